-- total_loans: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT CAST(count(DISTINCT loan_id) AS INTEGER) AS no_of_loans
FROM loans WHERE loan_date = DATE '2024-02-24'
