WITH lost AS (
    SELECT movies, movie_id, title AS movie_title, int_runtime, int_budget FROM bronze
    GROUP BY ALL HAVING bool_and(datasource = 'feed-01.example')
), entries AS (
    SELECT * FROM genre_entries WHERE origin = 'bronze'
)
SELECT 'genre_silver' AS table_name, movie_id, movie_title, genre_id, genre_name
FROM entries WHERE datasource = 'feed-01.example'
UNION ALL SELECT 'movie_genre', movie_id, movie_title, genre_id, genre_name
          FROM entries GROUP BY ALL HAVING bool_and(datasource = 'feed-01.example')
UNION ALL SELECT 'language_silver', movie_id, movie_title, NULL, NULL FROM lost
UNION ALL SELECT 'movie_silver', movie_id, movie_title, NULL, NULL FROM lost WHERE int_runtime IS NOT NULL
UNION ALL SELECT 'budget_silver', movie_id, movie_title, NULL, NULL FROM lost WHERE int_budget IS NOT NULL
UNION ALL SELECT 'budget_quarantine', movie_id, movie_title, NULL, NULL FROM lost WHERE int_budget < 1000000
