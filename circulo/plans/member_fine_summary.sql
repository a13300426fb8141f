-- member_fine_summary: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT member_id, count(*) AS fines,
       CAST(sum(total_overdue_fine) AS DECIMAL(20,4)) AS total_fined,
       CAST(sum(fines_paid) AS DECIMAL(20,4)) AS total_paid,
       CAST(sum(fines_outstanding) AS DECIMAL(20,4)) AS total_outstanding
FROM overdue_fines GROUP BY member_id
