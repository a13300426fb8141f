-- title_search: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT item_title, year_of_publication FROM catalogue
WHERE lower(item_title) LIKE '%the%'
