-- monthly_circulation: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT loan_id, member_id, item_id, loan_date FROM loans)
SELECT CAST(date_trunc('month', l.loan_date) AS DATE) AS month, rtrim(lower(c.item_type)) AS item_type,
       count(*) AS loans, count(DISTINCT l.member_id) AS borrowers
FROM l LEFT JOIN catalogue c ON c.item_id = l.item_id
GROUP BY 1, 2
