-- overdue_escalation_list: reference result in DuckDB SQL over the library tables, with default parameters.
WITH l AS (SELECT DISTINCT loan_id, member_id, loan_due_date FROM loans
           WHERE loan_return_date IS NULL AND loan_due_date < DATE '2025-01-01' AND member_id IS NOT NULL),
per AS (SELECT member_id, count(*) AS overdue_loans,
               CAST(max(date_diff('day', loan_due_date, DATE '2025-01-01')) AS INTEGER) AS max_days_overdue,
               CAST(sum(CAST(date_diff('day', loan_due_date, DATE '2025-01-01') * 0.1 AS DECIMAL(12,1))) AS DECIMAL(22,1)) AS accrued_fee
        FROM l GROUP BY member_id)
SELECT p.member_id, p.overdue_loans, p.max_days_overdue, p.accrued_fee,
       CASE WHEN p.max_days_overdue <= 14 THEN 'reminder'
            WHEN p.max_days_overdue <= 30 THEN 'second_notice' ELSE 'final_notice' END AS notice,
       m.first_name, m.last_name, m.email, m.telephone
FROM per p LEFT JOIN members m ON m.member_id = p.member_id
