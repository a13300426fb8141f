-- load_library: reference result in DuckDB SQL over the library tables, with default parameters.
-- Text lengths count UTF-16 code units: characters plus one for each beyond the basic plane.
WITH m AS (
  SELECT member_id, rtrim(lower(username), ' ') AS u, rtrim(lower(email), ' ') AS e,
         list_filter([
           CASE WHEN username IS NULL OR password_hash IS NULL OR first_name IS NULL OR last_name IS NULL OR address_1 IS NULL
                  OR postcode IS NULL OR dob IS NULL OR date_joined IS NULL THEN 'not_null' END,
           CASE WHEN list_bool_or(list_transform(
                  [[username, '40'], [salt, '36'], [first_name, '30'], [middle_name, '30'], [last_name, '30'], [address_1, '50'],
                   [address_2, '50'], [city, '50'], [postcode, '10'], [email, '100'], [telephone, '20']],
                  lambda x: coalesce(length(x[1]) + length(regexp_replace(x[1], '[\x{0}-\x{FFFF}]', '', 'g')) > CAST(x[2] AS INTEGER), false))) THEN 'too_long' END,
           CASE WHEN email IS NOT NULL AND email NOT LIKE '%_@_%._%' THEN 'email_format' END], lambda r: r IS NOT NULL) AS base
  FROM members),
mu AS (SELECT u, min(member_id) AS first FROM m WHERE len(base) = 0 GROUP BY u),
me AS (SELECT e, min(member_id) AS first FROM m WHERE len(base) = 0 AND e IS NOT NULL GROUP BY e),
mj AS (SELECT m.member_id AS key, list_concat(base, CASE WHEN coalesce(mu.first < member_id, false) OR coalesce(me.first < member_id, false) THEN ['unique'] ELSE [] END) AS rules
       FROM m LEFT JOIN mu ON mu.u = m.u LEFT JOIN me ON me.e = m.e),
c AS (
  SELECT item_id, rtrim(lower(isbn_no), ' ') AS i,
         list_filter([
           CASE WHEN item_title IS NULL OR item_type IS NULL OR author IS NULL OR year_of_publication IS NULL OR date_added IS NULL
                  OR current_status IS NULL THEN 'not_null' END,
           CASE WHEN list_bool_or(list_transform([[item_title, '100'], [item_type, '30'], [author, '100'], [current_status, '30'], [isbn_no, '50']],
                  lambda x: coalesce(length(x[1]) + length(regexp_replace(x[1], '[\x{0}-\x{FFFF}]', '', 'g')) > CAST(x[2] AS INTEGER), false))) THEN 'too_long' END],
           lambda r: r IS NOT NULL) AS base
  FROM catalogue),
ci AS (SELECT i, min(item_id) AS first FROM c WHERE len(base) = 0 AND i IS NOT NULL GROUP BY i),
cj AS (SELECT item_id AS key, list_concat(base, CASE WHEN coalesce(ci.first < item_id, false) THEN ['unique'] ELSE [] END) AS rules
       FROM c LEFT JOIN ci ON ci.i = c.i),
lj AS (SELECT loan_id AS key, list_filter([
         CASE WHEN member_id IS NULL OR item_id IS NULL OR loan_date IS NULL THEN 'not_null' END,
         CASE WHEN (member_id IS NOT NULL AND member_id NOT IN (SELECT key FROM mj WHERE len(rules) = 0))
                OR (item_id IS NOT NULL AND item_id NOT IN (SELECT key FROM cj WHERE len(rules) = 0)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS rules
       FROM (SELECT DISTINCT * FROM loans)),
fj AS (SELECT fine_id AS key, list_filter([
         CASE WHEN member_id IS NULL OR total_overdue_fine IS NULL OR fines_paid IS NULL OR fines_outstanding IS NULL THEN 'not_null' END,
         CASE WHEN greatest(abs(total_overdue_fine), abs(fines_paid), abs(fines_outstanding)) > 214748.3647 THEN 'out_of_range' END,
         CASE WHEN member_id IS NOT NULL AND member_id NOT IN (SELECT key FROM mj WHERE len(rules) = 0) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS rules
       FROM overdue_fines),
rj AS (SELECT repayment_id AS key, list_filter([
         CASE WHEN fine_id IS NULL OR repayment_date IS NULL OR amount_repaid IS NULL OR repayment_method IS NULL THEN 'not_null' END,
         CASE WHEN length(repayment_method) > 10 THEN 'too_long' END,
         CASE WHEN abs(amount_repaid) > 922337203685477.5807 THEN 'out_of_range' END,
         CASE WHEN fine_id IS NOT NULL AND fine_id NOT IN (SELECT key FROM fj WHERE len(rules) = 0) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS rules
       FROM repayments)
SELECT table_name, CAST(key AS VARCHAR) AS row_key, list_sort(rules) AS rules
FROM (SELECT 'members' AS table_name, * FROM mj UNION ALL SELECT 'catalogue', * FROM cj UNION ALL SELECT 'loans', * FROM lj
      UNION ALL SELECT 'overdue_fines', * FROM fj UNION ALL SELECT 'repayments', * FROM rj)
WHERE len(rules) > 0
