-- late_returns_report: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT DISTINCT loan_id, member_id, item_id, loan_due_date, loan_return_date,
       CAST(date_diff('day', loan_due_date, loan_return_date) AS INTEGER) AS days_late
FROM loans
WHERE loan_due_date IS NOT NULL AND loan_return_date IS NOT NULL AND loan_return_date > loan_due_date
