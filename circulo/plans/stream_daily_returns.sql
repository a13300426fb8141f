-- stream_daily_returns: reference result in DuckDB SQL over the library tables, with default parameters.
WITH s AS (SELECT DISTINCT return_seq, item_id, CAST(scanned_at AS DATE) AS scan_day FROM loan_returns)
SELECT scan_day, count(DISTINCT return_seq) AS scans, count(DISTINCT item_id) AS items FROM s GROUP BY scan_day
