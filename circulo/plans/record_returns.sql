-- record_returns: reference result in DuckDB SQL over the library tables, with default parameters.
WITH w AS (SELECT item_id, arg_max(loan_return_date, return_seq) AS d
           FROM loan_returns WHERE loan_return_date IS NOT NULL GROUP BY item_id)
SELECT l.loan_id, l.member_id, l.item_id, l.loan_date, l.loan_due_date,
       CASE WHEN w.item_id IS NOT NULL THEN w.d ELSE l.loan_return_date END AS loan_return_date,
       w.item_id IS NOT NULL AS changed
FROM loans l LEFT JOIN w ON w.item_id = l.item_id
