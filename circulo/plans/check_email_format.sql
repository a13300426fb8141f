-- check_email_format: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT 'members' AS table_name, 'email_format' AS rule, 'email' AS column_name, CAST(member_id AS VARCHAR) AS row_key
FROM members WHERE email IS NOT NULL AND NOT (email LIKE '%_@_%._%')
