-- fine_late_returns: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT * FROM loans),
     s AS (SELECT * FROM loan_returns WHERE loan_return_date IS NOT NULL),
     hits AS (SELECT l.loan_id, s.return_seq, s.loan_return_date FROM l JOIN s ON s.loan_id = l.loan_id
              UNION ALL SELECT l.loan_id, s.return_seq, s.loan_return_date FROM l JOIN s ON s.loan_id IS NULL AND s.item_id = l.item_id),
     won AS (SELECT loan_id, arg_max(loan_return_date, (return_seq, loan_return_date)) AS returned FROM hits GROUP BY loan_id)
SELECT (SELECT coalesce(max(fine_id), 0) FROM overdue_fines) + row_number() OVER (ORDER BY l.loan_id) AS fine_id, l.loan_id, l.member_id,
       CAST((won.returned - l.loan_due_date) * 0.1 AS DECIMAL(10,4)) AS total_overdue_fine, CAST(0 AS DECIMAL(10,4)) AS fines_paid,
       CAST((won.returned - l.loan_due_date) * 0.1 AS DECIMAL(10,4)) AS fines_outstanding
FROM l JOIN won ON won.loan_id = l.loan_id
WHERE l.loan_return_date IS NULL AND won.returned > l.loan_due_date AND l.member_id IN (SELECT member_id FROM members)
