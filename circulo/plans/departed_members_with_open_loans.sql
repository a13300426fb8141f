-- departed_members_with_open_loans: reference result in DuckDB SQL over the library tables, with default parameters.
WITH o AS (SELECT DISTINCT loan_id, member_id, loan_date FROM loans WHERE loan_return_date IS NULL)
SELECT m.member_id, m.date_left, count(*) AS open_loans, min(o.loan_date) AS oldest_open_loan_date
FROM members m JOIN o ON o.member_id = m.member_id
WHERE m.date_left IS NOT NULL
GROUP BY m.member_id, m.date_left
