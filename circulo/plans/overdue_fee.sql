-- overdue_fee: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT DISTINCT loan_id, member_id, item_id, loan_date, loan_due_date, loan_return_date,
       CAST(CASE WHEN loan_return_date IS NULL AND loan_due_date < DATE '2025-01-01' THEN date_diff('day', loan_due_date, DATE '2025-01-01') * 0.1 ELSE 0 END AS DECIMAL(12,1)) AS overdue_fee
FROM loans
