-- distinct_borrowers: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT DISTINCT member_id FROM loans WHERE member_id IS NOT NULL
