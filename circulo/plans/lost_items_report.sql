-- lost_items_report: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT c.item_id, c.item_title, c.date_lost_or_removed,
       CAST(count(DISTINCT l.loan_id) AS BIGINT) AS open_loans
FROM catalogue c
LEFT JOIN loans l ON l.item_id = c.item_id AND l.loan_return_date IS NULL
WHERE rtrim(lower(c.current_status)) = 'lost/removed'
GROUP BY c.item_id, c.item_title, c.date_lost_or_removed
