-- stream_book_releases: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT loan_id, item_id FROM loans)
SELECT s.return_seq, s.received_at, s.loan_id, l.item_id, 'Available' AS current_status
FROM loan_returns s
JOIN l ON l.loan_id = s.loan_id
JOIN catalogue c ON c.item_id = l.item_id
WHERE s.loan_return_date IS NOT NULL
  AND rtrim(lower(c.item_type)) = 'book' AND rtrim(lower(c.current_status)) IN ('on loan', 'overdue')
