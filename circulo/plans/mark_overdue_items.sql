-- mark_overdue_items: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT c.* REPLACE (CASE WHEN rtrim(lower(current_status), ' ') NOT IN ('overdue', 'lost/removed')
                          AND item_id IN (SELECT item_id FROM loans WHERE loan_return_date IS NULL AND loan_due_date < DATE '2025-01-01')
                         THEN 'Overdue' ELSE current_status END AS current_status)
FROM catalogue c
