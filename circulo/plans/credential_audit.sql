-- credential_audit: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT member_id, 'hash_length' AS finding FROM members
WHERE password_hash IS NULL OR octet_length(password_hash) <> 64
UNION ALL
SELECT member_id, 'missing_salt' FROM members WHERE salt IS NULL
UNION ALL
SELECT member_id, 'bad_salt' FROM members
WHERE salt IS NOT NULL AND NOT regexp_full_match(salt, '[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}')
UNION ALL
SELECT member_id, 'shared_salt' FROM members
WHERE salt IN (SELECT salt FROM members WHERE salt IS NOT NULL GROUP BY salt HAVING count(*) > 1)
