-- fee_fine_reconciliation: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT loan_id, member_id, loan_due_date FROM loans
           WHERE loan_return_date IS NULL AND loan_due_date < DATE '2025-01-01' AND member_id IS NOT NULL),
a AS (SELECT member_id, sum(CAST(date_diff('day', loan_due_date, DATE '2025-01-01') * 0.1 AS DECIMAL(12,1))) AS accrued
      FROM l GROUP BY member_id),
o AS (SELECT member_id, sum(fines_outstanding) AS owed FROM overdue_fines WHERE member_id IS NOT NULL GROUP BY member_id),
j AS (SELECT coalesce(a.member_id, o.member_id) AS member_id,
             CAST(coalesce(a.accrued, 0) AS DECIMAL(22,1)) AS accrued_fee,
             CAST(coalesce(o.owed, 0) AS DECIMAL(20,4)) AS fines_outstanding
      FROM a FULL OUTER JOIN o ON a.member_id = o.member_id)
SELECT * FROM j WHERE accrued_fee <> fines_outstanding
