-- dedupe_loans: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT DISTINCT * FROM loans
