-- validate_applications: reference result in DuckDB SQL over the library tables, with default parameters.
WITH taken_u AS (SELECT DISTINCT rtrim(lower(username)) AS k FROM members WHERE username IS NOT NULL),
taken_e AS (SELECT DISTINCT rtrim(lower(email)) AS k FROM members WHERE email IS NOT NULL),
a AS (
  SELECT application_id, rtrim(lower(username)) AS fu, rtrim(lower(email)) AS fe,
    list_sort(list_filter([
      CASE WHEN username IS NULL OR password IS NULL OR first_name IS NULL OR last_name IS NULL OR address_1 IS NULL OR postcode IS NULL OR dob IS NULL OR date_joined IS NULL THEN 'not_null' END,
      CASE WHEN coalesce((length(username) + length(regexp_replace(username, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 40, false) OR coalesce((length(password) + length(regexp_replace(password, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 50, false) OR coalesce((length(first_name) + length(regexp_replace(first_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 30, false) OR coalesce((length(middle_name) + length(regexp_replace(middle_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 30, false) OR coalesce((length(last_name) + length(regexp_replace(last_name, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 30, false) OR coalesce((length(address_1) + length(regexp_replace(address_1, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 50, false) OR coalesce((length(address_2) + length(regexp_replace(address_2, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 50, false) OR coalesce((length(city) + length(regexp_replace(city, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 50, false) OR coalesce((length(postcode) + length(regexp_replace(postcode, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 10, false) OR coalesce((length(email) + length(regexp_replace(email, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) OR coalesce((length(telephone) + length(regexp_replace(telephone, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20, false) THEN 'too_long' END,
      CASE WHEN (dob IS NOT NULL AND (CASE WHEN regexp_full_match(replace(dob, ' ', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(dob, ' ', '') AS DATE) WHEN regexp_full_match(replace(dob, ' ', ''), '[0-9]{4}') THEN try_cast(replace(dob, ' ', '') || '-01-01' AS DATE) END) IS NULL) OR (date_joined IS NOT NULL AND (CASE WHEN regexp_full_match(replace(date_joined, ' ', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(date_joined, ' ', '') AS DATE) WHEN regexp_full_match(replace(date_joined, ' ', ''), '[0-9]{4}') THEN try_cast(replace(date_joined, ' ', '') || '-01-01' AS DATE) END) IS NULL) OR (date_left IS NOT NULL AND (CASE WHEN regexp_full_match(replace(date_left, ' ', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(date_left, ' ', '') AS DATE) WHEN regexp_full_match(replace(date_left, ' ', ''), '[0-9]{4}') THEN try_cast(replace(date_left, ' ', '') || '-01-01' AS DATE) END) IS NULL) THEN 'bad_date' END,
      CASE WHEN email IS NOT NULL AND NOT (email LIKE '%_@_%._%') THEN 'bad_email' END,
      CASE WHEN rtrim(lower(username)) IN (SELECT k FROM taken_u) THEN 'username_taken' END,
      CASE WHEN rtrim(lower(email)) IN (SELECT k FROM taken_e) THEN 'email_taken' END
    ], lambda x: x IS NOT NULL)) AS base
  FROM member_applications),
passing AS (SELECT * FROM a WHERE len(base) = 0),
r AS (
  SELECT a.application_id,
    list_sort(list_distinct(list_concat(a.base, CASE WHEN
      EXISTS (SELECT 1 FROM passing p WHERE p.application_id < a.application_id AND p.fu = a.fu)
      OR EXISTS (SELECT 1 FROM passing p WHERE p.application_id < a.application_id AND p.fe = a.fe)
      THEN ['duplicate_in_batch'] ELSE [] END))) AS reasons
  FROM a)
SELECT application_id, len(reasons) = 0 AS accepted, reasons FROM r
