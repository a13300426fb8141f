-- item_loan_summary: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT loan_id, item_id, member_id, loan_date, loan_return_date FROM loans),
per AS (
  SELECT item_id, count(*) AS loans, count(*) FILTER (WHERE loan_return_date IS NULL) AS open_loans,
         count(DISTINCT member_id) AS borrowers, min(loan_date) AS first_loan_date,
         max(loan_date) AS last_loan_date
  FROM l GROUP BY item_id)
SELECT c.item_id, CAST(coalesce(p.loans, 0) AS BIGINT) AS loans,
       CAST(coalesce(p.open_loans, 0) AS BIGINT) AS open_loans,
       CAST(coalesce(p.borrowers, 0) AS BIGINT) AS borrowers,
       p.first_loan_date, p.last_loan_date
FROM catalogue c LEFT JOIN per p ON p.item_id = c.item_id
