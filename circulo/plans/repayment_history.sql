-- repayment_history: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT r.repayment_id, r.repayment_date, r.amount_repaid, r.repayment_method, r.fine_id,
       f.member_id, f.fines_outstanding
FROM repayments r LEFT JOIN overdue_fines f ON f.fine_id = r.fine_id
