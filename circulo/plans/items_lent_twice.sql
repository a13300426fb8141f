-- items_lent_twice: reference result in DuckDB SQL over the library tables.
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT b.loan_id, b.item_id, b.member_id, b.loan_date, count(*) AS still_out
FROM l b JOIN l a ON a.item_id = b.item_id AND (a.loan_date, a.loan_id) < (b.loan_date, b.loan_id)
  AND (a.loan_return_date IS NULL OR a.loan_return_date > b.loan_date)
GROUP BY ALL
