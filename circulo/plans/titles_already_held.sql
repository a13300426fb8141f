-- titles_already_held: reference result in DuckDB SQL over the library tables, for titles without classes in brackets.
SELECT intake_id, a.item_title, coalesce(held, 0) AS held, newest_publication
FROM acquisitions a LEFT JOIN (
  SELECT t.item_title, count(*) AS held, max(year_of_publication) AS newest_publication
  FROM (SELECT DISTINCT item_title FROM acquisitions) t JOIN catalogue c ON lower(c.item_title) LIKE '%' || lower(t.item_title) || '%'
  GROUP BY ALL) f ON f.item_title = a.item_title
