-- members_without_loans: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT member_id, first_name, middle_name, last_name, email, telephone
FROM members m
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.member_id = m.member_id)
