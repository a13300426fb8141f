-- overdue_loans_report: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (
  SELECT DISTINCT loan_id, member_id, item_id, loan_due_date FROM loans
  WHERE loan_return_date IS NULL AND loan_due_date < DATE '2025-01-01')
SELECT l.loan_id, l.member_id, l.item_id, c.item_title, l.loan_due_date,
       CAST(date_diff('day', l.loan_due_date, DATE '2025-01-01') AS INTEGER) AS days_overdue,
       CAST(date_diff('day', l.loan_due_date, DATE '2025-01-01') * 0.1 AS DECIMAL(12,1)) AS overdue_fee,
       m.first_name, m.last_name, m.email, m.telephone
FROM l
LEFT JOIN catalogue c ON c.item_id = l.item_id
LEFT JOIN members m ON m.member_id = l.member_id
