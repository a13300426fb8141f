-- integrity_audit: reference result in DuckDB SQL over the library tables, with default parameters.
(SELECT 'members' AS table_name, 'not_null' AS rule, 'username' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE username IS NULL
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
SELECT 'loans' AS table_name, 'not_null' AS rule, 'loan_date' AS column_name, CAST(loan_id AS VARCHAR) AS row_key FROM loans WHERE loan_date IS NULL)
UNION
(SELECT 'members' AS table_name, 'unique' AS rule, 'username' AS column_name, CAST(member_id AS VARCHAR) AS row_key
FROM members
WHERE rtrim(lower(username)) IN (SELECT rtrim(lower(username)) FROM members WHERE username IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION
(SELECT 'members' AS table_name, 'unique' AS rule, 'email' AS column_name, CAST(member_id AS VARCHAR) AS row_key
FROM members
WHERE rtrim(lower(email)) IN (SELECT rtrim(lower(email)) FROM members WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION
(SELECT 'catalogue' AS table_name, 'unique' AS rule, 'isbn_no' AS column_name, CAST(item_id AS VARCHAR) AS row_key
FROM catalogue
WHERE rtrim(lower(isbn_no)) IN (SELECT rtrim(lower(isbn_no)) FROM catalogue WHERE isbn_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION
(SELECT 'overdue_fines' AS table_name, 'foreign_key' AS rule, 'member_id' AS column_name, CAST(x.fine_id AS VARCHAR) AS row_key
FROM overdue_fines x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members y WHERE y.member_id = x.member_id)
UNION
SELECT 'repayments' AS table_name, 'foreign_key' AS rule, 'fine_id' AS column_name, CAST(x.repayment_id AS VARCHAR) AS row_key
FROM repayments x WHERE x.fine_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM overdue_fines y WHERE y.fine_id = x.fine_id)
UNION
SELECT 'loans' AS table_name, 'foreign_key' AS rule, 'member_id' AS column_name, CAST(x.loan_id AS VARCHAR) AS row_key
FROM loans x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members y WHERE y.member_id = x.member_id)
UNION
SELECT 'loans' AS table_name, 'foreign_key' AS rule, 'item_id' AS column_name, CAST(x.loan_id AS VARCHAR) AS row_key
FROM loans x WHERE x.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalogue y WHERE y.item_id = x.item_id))
UNION
(SELECT 'members' AS table_name, 'email_format' AS rule, 'email' AS column_name, CAST(member_id AS VARCHAR) AS row_key
FROM members WHERE email IS NOT NULL AND NOT (email LIKE '%_@_%._%'))
UNION
(SELECT 'members' AS table_name, 'too_long' AS rule, 'username' AS column_name, CAST(member_id AS VARCHAR) AS row_key FROM members WHERE username IS NOT NULL AND (length(username) + length(regexp_replace(username, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40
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
SELECT 'repayments' AS table_name, 'out_of_range' AS rule, 'amount_repaid' AS column_name, CAST(repayment_id AS VARCHAR) AS row_key FROM repayments WHERE amount_repaid < CAST('-922337203685477.5808' AS DECIMAL(38,4)) OR amount_repaid > CAST('922337203685477.5807' AS DECIMAL(38,4)))
UNION
(SELECT table_name, rule, column_name, row_key FROM (SELECT 'members' AS table_name, 'primary_key' AS rule, 'member_id' AS column_name, CAST(member_id AS VARCHAR) AS row_key, count(*) AS rows
FROM members GROUP BY member_id HAVING count(*) > 1 OR member_id IS NULL
UNION ALL
SELECT 'catalogue' AS table_name, 'primary_key' AS rule, 'item_id' AS column_name, CAST(item_id AS VARCHAR) AS row_key, count(*) AS rows
FROM catalogue GROUP BY item_id HAVING count(*) > 1 OR item_id IS NULL
UNION ALL
SELECT 'loans' AS table_name, 'primary_key' AS rule, 'loan_id' AS column_name, CAST(loan_id AS VARCHAR) AS row_key, count(*) AS rows
FROM loans GROUP BY loan_id HAVING count(*) > 1 OR loan_id IS NULL
UNION ALL
SELECT 'overdue_fines' AS table_name, 'primary_key' AS rule, 'fine_id' AS column_name, CAST(fine_id AS VARCHAR) AS row_key, count(*) AS rows
FROM overdue_fines GROUP BY fine_id HAVING count(*) > 1 OR fine_id IS NULL
UNION ALL
SELECT 'repayments' AS table_name, 'primary_key' AS rule, 'repayment_id' AS column_name, CAST(repayment_id AS VARCHAR) AS row_key, count(*) AS rows
FROM repayments GROUP BY repayment_id HAVING count(*) > 1 OR repayment_id IS NULL))
