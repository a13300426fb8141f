-- check_foreign_keys: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT 'overdue_fines' AS table_name, 'foreign_key' AS rule, 'member_id' AS column_name, CAST(x.fine_id AS VARCHAR) AS row_key
FROM overdue_fines x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members y WHERE y.member_id = x.member_id)
UNION
SELECT 'repayments' AS table_name, 'foreign_key' AS rule, 'fine_id' AS column_name, CAST(x.repayment_id AS VARCHAR) AS row_key
FROM repayments x WHERE x.fine_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM overdue_fines y WHERE y.fine_id = x.fine_id)
UNION
SELECT 'loans' AS table_name, 'foreign_key' AS rule, 'member_id' AS column_name, CAST(x.loan_id AS VARCHAR) AS row_key
FROM loans x WHERE x.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members y WHERE y.member_id = x.member_id)
UNION
SELECT 'loans' AS table_name, 'foreign_key' AS rule, 'item_id' AS column_name, CAST(x.loan_id AS VARCHAR) AS row_key
FROM loans x WHERE x.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalogue y WHERE y.item_id = x.item_id)
