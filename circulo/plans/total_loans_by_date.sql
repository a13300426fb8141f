-- total_loans_by_date: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT CAST(d.generate_series AS DATE) AS loan_date,
       CAST(count(DISTINCT l.loan_id) AS INTEGER) AS no_of_loans
FROM generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 DAY) d
LEFT JOIN loans l ON l.loan_date = CAST(d.generate_series AS DATE)
GROUP BY 1
