SELECT 'bronze' AS table_name, count(*) AS row_count FROM delivered
UNION ALL SELECT 'corrupt_files', count(*) FROM landing_files WHERE picked AND NOT readable
UNION ALL SELECT 'language_silver', count(*) FROM delivered_once
UNION ALL SELECT 'movie_silver', count(int_runtime) FROM delivered_once
UNION ALL SELECT 'budget_silver', count(int_budget) FROM delivered_once
UNION ALL SELECT 'budget_quarantine', count(*) FROM delivered_once WHERE int_budget < 1000000
UNION ALL SELECT 'genre_silver', count(*) FROM genre_entries WHERE origin = 'file'
UNION ALL SELECT 'movie_genre', count(*)
          FROM (SELECT DISTINCT movie_id, title, genre_id, genre_name FROM genre_entries WHERE origin = 'file')
