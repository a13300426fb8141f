-- member_activity_segments: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT loan_id, member_id, loan_date FROM loans
           WHERE loan_date <= DATE '2025-01-01' AND member_id IS NOT NULL),
per AS (SELECT member_id, max(loan_date) AS last_loan_date,
               count(*) FILTER (WHERE loan_date > DATE '2025-01-01' - INTERVAL 365 DAY) AS loans_last_year
        FROM l GROUP BY member_id)
SELECT m.member_id, p.last_loan_date,
       CAST(date_diff('day', p.last_loan_date, DATE '2025-01-01') AS INTEGER) AS days_since_last_loan,
       CAST(coalesce(p.loans_last_year, 0) AS BIGINT) AS loans_last_year,
       CASE WHEN m.date_left <= DATE '2025-01-01' THEN 'departed'
            WHEN p.last_loan_date IS NULL THEN 'never'
            WHEN date_diff('day', p.last_loan_date, DATE '2025-01-01') <= 90 THEN 'active'
            WHEN date_diff('day', p.last_loan_date, DATE '2025-01-01') <= 365 THEN 'lapsing'
            ELSE 'dormant' END AS segment
FROM members m LEFT JOIN per p ON p.member_id = m.member_id
