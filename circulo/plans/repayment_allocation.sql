-- repayment_allocation: reference result in DuckDB SQL over the library tables, with default parameters.
WITH paid AS (SELECT r.repayment_id, r.repayment_date, r.amount_repaid, f.member_id
              FROM repayments r LEFT JOIN overdue_fines f ON f.fine_id = r.fine_id),
     f AS (SELECT fine_id, member_id, total_overdue_fine AS total,
                  sum(total_overdue_fine) OVER (PARTITION BY member_id ORDER BY fine_id) AS upto
           FROM overdue_fines WHERE total_overdue_fine > 0),
     p AS (SELECT repayment_id, member_id, amount_repaid AS amount,
                  sum(amount_repaid) OVER (PARTITION BY member_id ORDER BY repayment_date, repayment_id) AS upto
           FROM paid WHERE amount_repaid > 0 AND member_id IS NOT NULL),
     parts AS (SELECT p.repayment_id, f.fine_id, p.member_id,
                      least(p.upto, f.upto) - greatest(p.upto - p.amount, f.upto - f.total) AS amount
               FROM p JOIN f ON f.member_id = p.member_id AND f.upto > p.upto - p.amount AND f.upto - f.total < p.upto),
     used AS (SELECT repayment_id, sum(amount) AS amount FROM parts GROUP BY 1)
SELECT repayment_id, fine_id, member_id, CAST(amount AS DECIMAL(19,4)) AS amount FROM parts
UNION ALL
SELECT paid.repayment_id, NULL, member_id, CAST(amount_repaid - coalesce(used.amount, 0) AS DECIMAL(19,4))
FROM paid LEFT JOIN used ON used.repayment_id = paid.repayment_id
WHERE amount_repaid - coalesce(used.amount, 0) <> 0 OR amount_repaid <= 0
