-- never_borrowed_items: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT item_id, item_title, item_type, date_added
FROM catalogue c
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.item_id = c.item_id)
