-- items_overdue: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT loan_id, member_id, item_id FROM loans)
SELECT c.item_title, f.total_overdue_fine, f.fines_outstanding, m.member_id,
       m.first_name, m.last_name, m.email, m.telephone
FROM catalogue c
JOIN l ON l.item_id = c.item_id
JOIN members m ON m.member_id = l.member_id
JOIN overdue_fines f ON f.member_id = m.member_id
WHERE rtrim(lower(c.current_status)) = 'overdue'
