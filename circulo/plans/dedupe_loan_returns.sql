-- dedupe_loan_returns: reference result in DuckDB SQL over the library tables, with default parameters.
SELECT return_seq, loan_id, item_id, loan_return_date, scanned_at, received_at
FROM loan_returns
QUALIFY row_number() OVER (PARTITION BY return_seq
  ORDER BY received_at NULLS FIRST, loan_id NULLS FIRST, item_id NULLS FIRST,
           loan_return_date NULLS FIRST, scanned_at NULLS FIRST) = 1
