-- assign_ids: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT intake_id,
       (SELECT coalesce(max(item_id), 0) FROM catalogue) + row_number() OVER (ORDER BY intake_id) AS item_id
FROM acquisitions
