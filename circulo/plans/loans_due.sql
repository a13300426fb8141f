-- loans_due: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT DISTINCT l.loan_id, l.item_id, c.item_title, l.loan_due_date
FROM loans l JOIN catalogue c ON l.item_id = c.item_id
WHERE rtrim(lower(c.current_status)) = 'overdue' AND l.loan_due_date <= DATE '2025-01-06'
