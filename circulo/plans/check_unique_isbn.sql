-- check_unique_isbn: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT 'catalogue' AS table_name, 'unique' AS rule, 'isbn_no' AS column_name, CAST(item_id AS VARCHAR) AS row_key
FROM catalogue
WHERE rtrim(lower(isbn_no)) IN (SELECT rtrim(lower(isbn_no)) FROM catalogue WHERE isbn_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
