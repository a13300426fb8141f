-- check_unique_username: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT 'members' AS table_name, 'unique' AS rule, 'username' AS column_name, CAST(member_id AS VARCHAR) AS row_key
FROM members
WHERE rtrim(lower(username)) IN (SELECT rtrim(lower(username)) FROM members WHERE username IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
