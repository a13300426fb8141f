-- record_returns_by_loan: reference result in DuckDB SQL over the library tables, with default parameters.
WITH w AS (SELECT loan_id, arg_max(loan_return_date, return_seq) AS d
           FROM loan_returns WHERE loan_return_date IS NOT NULL AND loan_id IS NOT NULL GROUP BY loan_id)
SELECT l.loan_id, l.member_id, l.item_id, l.loan_date, l.loan_due_date,
       CASE WHEN w.loan_id IS NOT NULL THEN w.d ELSE l.loan_return_date END AS loan_return_date,
       w.loan_id IS NOT NULL AS changed
FROM loans l LEFT JOIN w ON w.loan_id = l.loan_id
