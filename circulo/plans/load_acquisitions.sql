-- load_acquisitions: reference result in DuckDB SQL over the library tables, with default parameters.
WITH held AS (SELECT DISTINCT rtrim(lower(isbn_no)) AS k FROM catalogue WHERE isbn_no IS NOT NULL),
a AS (
  SELECT *, rtrim(lower(isbn_no)) AS fi,
    (item_title IS NOT NULL AND item_type IS NOT NULL AND author IS NOT NULL AND current_status IS NOT NULL
     AND (CASE WHEN regexp_full_match(replace(year_of_publication, ' ', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(year_of_publication, ' ', '') AS DATE) WHEN regexp_full_match(replace(year_of_publication, ' ', ''), '[0-9]{4}') THEN try_cast(replace(year_of_publication, ' ', '') || '-01-01' AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(replace(date_added, ' ', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(date_added, ' ', '') AS DATE) WHEN regexp_full_match(replace(date_added, ' ', ''), '[0-9]{4}') THEN try_cast(replace(date_added, ' ', '') || '-01-01' AS DATE) END) IS NOT NULL
     AND NOT (date_lost_or_removed IS NOT NULL AND (CASE WHEN regexp_full_match(replace(date_lost_or_removed, ' ', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(date_lost_or_removed, ' ', '') AS DATE) WHEN regexp_full_match(replace(date_lost_or_removed, ' ', ''), '[0-9]{4}') THEN try_cast(replace(date_lost_or_removed, ' ', '') || '-01-01' AS DATE) END) IS NULL)
     AND NOT (coalesce((length(item_title) + length(regexp_replace(item_title, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) OR coalesce((length(item_type) + length(regexp_replace(item_type, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 30, false) OR coalesce((length(author) + length(regexp_replace(author, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) OR coalesce((length(current_status) + length(regexp_replace(current_status, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 30, false) OR coalesce((length(isbn_no) + length(regexp_replace(isbn_no, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 50, false))) AS ok_other
  FROM acquisitions),
acc AS (
  SELECT a.* FROM a
  WHERE ok_other
    AND (fi IS NULL OR (fi NOT IN (SELECT k FROM held)
         AND NOT EXISTS (SELECT 1 FROM a b WHERE b.ok_other AND b.fi = a.fi AND b.intake_id < a.intake_id))))
SELECT intake_id,
       (SELECT coalesce(max(item_id), 0) FROM catalogue) + row_number() OVER (ORDER BY intake_id) AS item_id,
       item_title, item_type, author, (CASE WHEN regexp_full_match(replace(year_of_publication, ' ', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(year_of_publication, ' ', '') AS DATE) WHEN regexp_full_match(replace(year_of_publication, ' ', ''), '[0-9]{4}') THEN try_cast(replace(year_of_publication, ' ', '') || '-01-01' AS DATE) END) AS year_of_publication,
       (CASE WHEN regexp_full_match(replace(date_added, ' ', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(date_added, ' ', '') AS DATE) WHEN regexp_full_match(replace(date_added, ' ', ''), '[0-9]{4}') THEN try_cast(replace(date_added, ' ', '') || '-01-01' AS DATE) END) AS date_added, current_status,
       (CASE WHEN regexp_full_match(replace(date_lost_or_removed, ' ', ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(replace(date_lost_or_removed, ' ', '') AS DATE) WHEN regexp_full_match(replace(date_lost_or_removed, ' ', ''), '[0-9]{4}') THEN try_cast(replace(date_lost_or_removed, ' ', '') || '-01-01' AS DATE) END) AS date_lost_or_removed, isbn_no
FROM acc
