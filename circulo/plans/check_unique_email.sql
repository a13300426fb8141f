-- check_unique_email: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT 'members' AS table_name, 'unique' AS rule, 'email' AS column_name, CAST(member_id AS VARCHAR) AS row_key
FROM members
WHERE rtrim(lower(email)) IN (SELECT rtrim(lower(email)) FROM members WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
