-- members_with_outstanding_fines: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT m.member_id, m.first_name, m.last_name, m.email, m.telephone,
       CAST(sum(f.fines_outstanding) AS DECIMAL(20,4)) AS outstanding
FROM members m JOIN overdue_fines f ON f.member_id = m.member_id
GROUP BY m.member_id, m.first_name, m.last_name, m.email, m.telephone
HAVING sum(f.fines_outstanding) > 0
