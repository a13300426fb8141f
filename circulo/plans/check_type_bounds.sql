-- check_type_bounds: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT 'members' AS table_name, 'too_long' AS rule, 'username' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE username IS NOT NULL AND (length(username) + length(regexp_replace(username, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40
UNION
SELECT 'members' AS table_name, 'too_long' AS rule, 'salt' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE salt IS NOT NULL AND (length(salt) + length(regexp_replace(salt, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 36
UNION
SELECT 'members' AS table_name, 'too_long' AS rule, 'first_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE first_name IS NOT NULL AND (length(first_name) + length(regexp_replace(first_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 30
UNION
SELECT 'members' AS table_name, 'too_long' AS rule, 'middle_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE middle_name IS NOT NULL AND (length(middle_name) + length(regexp_replace(middle_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 30
UNION
SELECT 'members' AS table_name, 'too_long' AS rule, 'last_name' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE last_name IS NOT NULL AND (length(last_name) + length(regexp_replace(last_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 30
UNION
SELECT 'members' AS table_name, 'too_long' AS rule, 'address_1' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE address_1 IS NOT NULL AND (length(address_1) + length(regexp_replace(address_1, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 50
UNION
SELECT 'members' AS table_name, 'too_long' AS rule, 'address_2' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE address_2 IS NOT NULL AND (length(address_2) + length(regexp_replace(address_2, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 50
UNION
SELECT 'members' AS table_name, 'too_long' AS rule, 'city' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE city IS NOT NULL AND (length(city) + length(regexp_replace(city, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 50
UNION
SELECT 'members' AS table_name, 'too_long' AS rule, 'postcode' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE postcode IS NOT NULL AND (length(postcode) + length(regexp_replace(postcode, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 10
UNION
SELECT 'members' AS table_name, 'too_long' AS rule, 'email' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE email IS NOT NULL AND (length(email) + length(regexp_replace(email, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100
UNION
SELECT 'members' AS table_name, 'too_long' AS rule, 'telephone' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE telephone IS NOT NULL AND (length(telephone) + length(regexp_replace(telephone, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20
UNION
SELECT 'catalogue' AS table_name, 'too_long' AS rule, 'item_title' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue WHERE item_title IS NOT NULL AND (length(item_title) + length(regexp_replace(item_title, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100
UNION
SELECT 'catalogue' AS table_name, 'too_long' AS rule, 'item_type' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue WHERE item_type IS NOT NULL AND (length(item_type) + length(regexp_replace(item_type, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 30
UNION
SELECT 'catalogue' AS table_name, 'too_long' AS rule, 'author' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue WHERE author IS NOT NULL AND (length(author) + length(regexp_replace(author, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100
UNION
SELECT 'catalogue' AS table_name, 'too_long' AS rule, 'current_status' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue WHERE current_status IS NOT NULL AND (length(current_status) + length(regexp_replace(current_status, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 30
UNION
SELECT 'catalogue' AS table_name, 'too_long' AS rule, 'isbn_no' AS column_name, CAST(item_id AS VARCHAR) AS row_key FROM catalogue WHERE isbn_no IS NOT NULL AND (length(isbn_no) + length(regexp_replace(isbn_no, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 50
UNION
SELECT 'repayments' AS table_name, 'too_long' AS rule, 'repayment_method' AS column_name, CAST(repayment_id AS VARCHAR) AS row_key FROM repayments WHERE repayment_method IS NOT NULL AND (length(repayment_method) + length(regexp_replace(repayment_method, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 10
UNION
SELECT 'overdue_fines' AS table_name, 'out_of_range' AS rule, 'total_overdue_fine' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM overdue_fines WHERE total_overdue_fine < -214748.3648 OR total_overdue_fine > 214748.3647
UNION
SELECT 'overdue_fines' AS table_name, 'out_of_range' AS rule, 'fines_paid' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM overdue_fines WHERE fines_paid < -214748.3648 OR fines_paid > 214748.3647
UNION
SELECT 'overdue_fines' AS table_name, 'out_of_range' AS rule, 'fines_outstanding' AS column_name, CAST(fine_id AS VARCHAR) AS row_key FROM overdue_fines WHERE fines_outstanding < -214748.3648 OR fines_outstanding > 214748.3647
UNION
SELECT 'repayments' AS table_name, 'out_of_range' AS rule, 'amount_repaid' AS column_name, CAST(repayment_id AS VARCHAR) AS row_key FROM repayments WHERE amount_repaid < CAST('-922337203685477.5808' AS DECIMAL(38,4)) OR amount_repaid > CAST('922337203685477.5807' AS DECIMAL(38,4))
