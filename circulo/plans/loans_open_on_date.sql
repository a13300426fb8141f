-- loans_open_on_date: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT DISTINCT loan_id, member_id, item_id, loan_date, loan_due_date
FROM loans
WHERE loan_date <= DATE '2024-06-30'
  AND (loan_return_date IS NULL OR loan_return_date > DATE '2024-06-30')
