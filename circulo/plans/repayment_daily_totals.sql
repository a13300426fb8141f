-- repayment_daily_totals: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT CAST(repayment_date AS DATE) AS repayment_day, rtrim(lower(repayment_method)) AS repayment_method,
       count(*) AS payments, CAST(sum(amount_repaid) AS DECIMAL(29,4)) AS amount
FROM repayments GROUP BY 1, 2
