-- check_not_null: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT 'members' AS table_name, 'not_null' AS rule, 'username' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE username IS NULL
UNION
SELECT 'members' AS table_name, 'not_null' AS rule, 'password_hash' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE password_hash IS NULL
UNION
SELECT 'members' AS table_name, 'not_null' AS rule, 'first_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE first_name IS NULL
UNION
SELECT 'members' AS table_name, 'not_null' AS rule, 'last_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE last_name IS NULL
UNION
SELECT 'members' AS table_name, 'not_null' AS rule, 'address_1' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE address_1 IS NULL
UNION
SELECT 'members' AS table_name, 'not_null' AS rule, 'postcode' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE postcode IS NULL
UNION
SELECT 'members' AS table_name, 'not_null' AS rule, 'dob' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE dob IS NULL
UNION
SELECT 'members' AS table_name, 'not_null' AS rule, 'date_joined' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE date_joined IS NULL
UNION
SELECT 'overdue_fines' AS table_name, 'not_null' AS rule, 'member_id' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM overdue_fines WHERE member_id IS NULL
UNION
SELECT 'overdue_fines' AS table_name, 'not_null' AS rule, 'total_overdue_fine' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM overdue_fines WHERE total_overdue_fine IS NULL
UNION
SELECT 'overdue_fines' AS table_name, 'not_null' AS rule, 'fines_paid' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM overdue_fines WHERE fines_paid IS NULL
UNION
SELECT 'overdue_fines' AS table_name, 'not_null' AS rule, 'fines_outstanding' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM overdue_fines WHERE fines_outstanding IS NULL
UNION
SELECT 'repayments' AS table_name, 'not_null' AS rule, 'fine_id' AS column_name, CAST(repayment_id AS VARCHAR) AS row_key FROM repayments WHERE fine_id IS NULL
UNION
SELECT 'repayments' AS table_name, 'not_null' AS rule, 'repayment_date' AS column_name, CAST(repayment_id AS VARCHAR) AS row_key FROM repayments WHERE repayment_date IS NULL
UNION
SELECT 'repayments' AS table_name, 'not_null' AS rule, 'amount_repaid' AS column_name, CAST(repayment_id AS VARCHAR) AS row_key FROM repayments WHERE amount_repaid IS NULL
UNION
SELECT 'repayments' AS table_name, 'not_null' AS rule, 'repayment_method' AS column_name, CAST(repayment_id AS VARCHAR) AS row_key FROM repayments WHERE repayment_method IS NULL
UNION
SELECT 'catalogue' AS table_name, 'not_null' AS rule, 'item_title' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue WHERE item_title IS NULL
UNION
SELECT 'catalogue' AS table_name, 'not_null' AS rule, 'item_type' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue WHERE item_type IS NULL
UNION
SELECT 'catalogue' AS table_name, 'not_null' AS rule, 'author' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue WHERE author IS NULL
UNION
SELECT 'catalogue' AS table_name, 'not_null' AS rule, 'year_of_publication' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue WHERE year_of_publication IS NULL
UNION
SELECT 'catalogue' AS table_name, 'not_null' AS rule, 'date_added' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue WHERE date_added IS NULL
UNION
SELECT 'catalogue' AS table_name, 'not_null' AS rule, 'current_status' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue WHERE current_status IS NULL
UNION
SELECT 'loans' AS table_name, 'not_null' AS rule, 'member_id' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE member_id IS NULL
UNION
SELECT 'loans' AS table_name, 'not_null' AS rule, 'item_id' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE item_id IS NULL
UNION
SELECT 'loans' AS table_name, 'not_null' AS rule, 'loan_date' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE loan_date IS NULL
