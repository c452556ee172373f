-- All columns but movie_title: rows with one movie id may come in any order.
SELECT 'budget' AS listing, row_number() OVER (ORDER BY movie_id NULLS FIRST) AS list_position, movie_id
FROM new_documents WHERE int_budget IS NOT NULL
UNION ALL
SELECT 'language', row_number() OVER (ORDER BY movie_id DESC NULLS LAST), movie_id FROM new_documents
