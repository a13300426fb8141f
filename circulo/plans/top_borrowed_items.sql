-- top_borrowed_items: reference result in DuckDB SQL over the library tables, with default parameters.
WITH per AS (SELECT item_id, count(DISTINCT loan_id) AS loans FROM loans GROUP BY item_id),
ranked AS (SELECT item_id, loans,
                  CAST(row_number() OVER (ORDER BY loans DESC, item_id) AS INTEGER) AS rank FROM per)
SELECT r.rank, r.item_id, c.item_title, r.loans
FROM ranked r LEFT JOIN catalogue c ON c.item_id = r.item_id
WHERE r.rank <= 100
