-- fine_balance_reconciliation: reference result in DuckDB SQL over the library tables, with default parameters.
WITH r AS (SELECT fine_id, sum(amount_repaid) AS repaid FROM repayments GROUP BY fine_id),
j AS (
  SELECT f.fine_id, f.member_id, f.total_overdue_fine, f.fines_paid, f.fines_outstanding,
         CAST(coalesce(r.repaid, 0) AS DECIMAL(29,4)) AS repaid
  FROM overdue_fines f LEFT JOIN r ON r.fine_id = f.fine_id)
SELECT *, total_overdue_fine = fines_paid + fines_outstanding AS balance_ok, repaid = fines_paid AS repaid_ok
FROM j
WHERE NOT (total_overdue_fine = fines_paid + fines_outstanding) OR NOT (repaid = fines_paid)
