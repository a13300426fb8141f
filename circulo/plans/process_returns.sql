-- process_returns: reference result in DuckDB SQL over the library tables, with default parameters.
WITH s AS (SELECT * FROM loan_returns WHERE loan_return_date IS NOT NULL),
l AS (SELECT DISTINCT loan_id, item_id FROM loans),
targets AS (
  SELECT l.loan_id, l.item_id, s.return_seq, s.loan_return_date
  FROM s JOIN l ON s.loan_id = l.loan_id
  UNION ALL
  SELECT l.loan_id, l.item_id, s.return_seq, s.loan_return_date
  FROM s JOIN l ON s.loan_id IS NULL AND s.item_id = l.item_id),
u AS (SELECT loan_id, any_value(item_id) AS item_id, arg_max(loan_return_date, return_seq) AS d
      FROM targets GROUP BY loan_id),
per AS (SELECT item_id, count(*) AS loans_updated, max(d) AS last_return_date FROM u GROUP BY item_id)
SELECT per.item_id, per.loans_updated, per.last_return_date,
       CASE WHEN rtrim(lower(c.item_type)) = 'book' AND rtrim(lower(c.current_status)) IN ('on loan', 'overdue')
            THEN 'Available' ELSE c.current_status END AS new_status
FROM per LEFT JOIN catalogue c ON c.item_id = per.item_id
