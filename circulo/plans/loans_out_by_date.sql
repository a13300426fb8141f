-- loans_out_by_date: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT * FROM loans),
     dates AS (SELECT CAST(d AS DATE) AS on_date FROM generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d))
SELECT on_date, count(loan_id) AS loans_out, count(CASE WHEN loan_due_date < on_date THEN 1 END) AS overdue
FROM dates LEFT JOIN l ON loan_date <= on_date AND (loan_return_date IS NULL OR loan_return_date > on_date)
GROUP BY on_date
