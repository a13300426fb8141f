-- overdue_by_item_type: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT loan_id, item_id, loan_due_date FROM loans
           WHERE loan_return_date IS NULL AND loan_due_date < DATE '2025-01-01')
SELECT rtrim(lower(c.item_type)) AS item_type, count(*) AS overdue_loans,
       CAST(sum(CAST(date_diff('day', l.loan_due_date, DATE '2025-01-01') * 0.1 AS DECIMAL(12,1))) AS DECIMAL(22,1)) AS total_fee
FROM l LEFT JOIN catalogue c ON c.item_id = l.item_id
GROUP BY 1
