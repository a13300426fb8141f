-- loan_history: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT loan_id, member_id, item_id, loan_date, loan_due_date FROM loans)
SELECT l.loan_id, l.member_id, l.item_id, c.item_title, l.loan_date, l.loan_due_date,
       f.total_overdue_fine, f.fines_outstanding
FROM l
JOIN members m ON l.member_id = m.member_id
JOIN catalogue c ON l.item_id = c.item_id
JOIN overdue_fines f ON f.member_id = l.member_id
