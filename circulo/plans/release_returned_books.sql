-- release_returned_books: reference result in DuckDB SQL over the library tables, with default parameters.
WITH w AS (SELECT loan_id, arg_max(loan_return_date, return_seq) AS d
           FROM loan_returns WHERE loan_return_date IS NOT NULL AND loan_id IS NOT NULL GROUP BY loan_id),
t AS (SELECT DISTINCT l.item_id FROM loans l JOIN w ON w.loan_id = l.loan_id)
SELECT c.item_id, c.item_title, c.item_type, c.author, c.year_of_publication, c.date_added,
       CASE WHEN t.item_id IS NOT NULL AND rtrim(lower(c.item_type)) = 'book'
                 AND rtrim(lower(c.current_status)) IN ('on loan', 'overdue')
            THEN 'Available' ELSE c.current_status END AS current_status,
       c.date_lost_or_removed, c.isbn_no
FROM catalogue c LEFT JOIN t ON t.item_id = c.item_id
