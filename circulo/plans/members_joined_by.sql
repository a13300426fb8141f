-- members_joined_by: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT * FROM members WHERE date_joined < DATE '2021-01-01'
