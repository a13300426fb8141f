-- status_consistency_audit: reference result in DuckDB SQL over the library tables, with default parameters.
WITH o AS (SELECT DISTINCT item_id FROM loans WHERE loan_return_date IS NULL),
c AS (SELECT c.item_id, c.current_status, c.date_lost_or_removed, rtrim(lower(c.current_status)) AS s,
             o.item_id IS NOT NULL AS has_open
      FROM catalogue c LEFT JOIN o ON o.item_id = c.item_id)
SELECT item_id, 'unknown_status' AS finding, current_status FROM c
WHERE s IS NULL OR s NOT IN ('available', 'on loan', 'overdue', 'lost/removed')
UNION ALL
SELECT item_id, 'lent_without_open_loan', current_status FROM c WHERE s IN ('on loan', 'overdue') AND NOT has_open
UNION ALL
SELECT item_id, 'available_with_open_loan', current_status FROM c WHERE s = 'available' AND has_open
UNION ALL
SELECT item_id, 'lost_without_date', current_status FROM c WHERE s = 'lost/removed' AND date_lost_or_removed IS NULL
