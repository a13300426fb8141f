-- member_loan_summary: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT loan_id, member_id, loan_date, loan_due_date, loan_return_date FROM loans),
per AS (
  SELECT member_id, count(*) AS loans,
         count(*) FILTER (WHERE loan_return_date IS NULL) AS open_loans,
         count(*) FILTER (WHERE loan_return_date IS NULL AND loan_due_date < DATE '2025-01-01') AS overdue_loans,
         sum(CAST(CASE WHEN loan_return_date IS NULL AND loan_due_date < DATE '2025-01-01' THEN date_diff('day', loan_due_date, DATE '2025-01-01') * 0.1 ELSE 0 END AS DECIMAL(12,1))) AS accrued_fee,
         max(loan_date) AS last_loan_date
  FROM l GROUP BY member_id)
SELECT m.member_id, CAST(coalesce(p.loans, 0) AS BIGINT) AS loans,
       CAST(coalesce(p.open_loans, 0) AS BIGINT) AS open_loans,
       CAST(coalesce(p.overdue_loans, 0) AS BIGINT) AS overdue_loans,
       CAST(coalesce(p.accrued_fee, 0) AS DECIMAL(22,1)) AS accrued_fee,
       p.last_loan_date
FROM members m LEFT JOIN per p ON p.member_id = m.member_id
