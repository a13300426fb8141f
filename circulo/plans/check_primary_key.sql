-- check_primary_key: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT 'members' AS table_name, 'primary_key' AS rule, 'member_id' AS column_name, CAST(member_id AS VARCHAR) AS row_key, count(*) AS rows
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
FROM repayments GROUP BY repayment_id HAVING count(*) > 1 OR repayment_id IS NULL
