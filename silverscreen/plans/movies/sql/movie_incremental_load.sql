WITH arrivals AS (
    SELECT *, origin = 'file' AS before FROM documents WHERE origin IN ('file', 'line')
), once AS (
    SELECT movies, int_runtime, int_budget, bool_or(before) AS before FROM arrivals GROUP BY ALL
), stored AS (
    SELECT 'bronze' AS table_name, before FROM arrivals
    UNION ALL SELECT 'movie_silver', before FROM once WHERE int_runtime IS NOT NULL
    UNION ALL SELECT 'budget_silver', before FROM once WHERE int_budget IS NOT NULL
    UNION ALL SELECT 'budget_quarantine', before FROM once WHERE int_budget < 1000000
    UNION ALL SELECT 'language_silver', before FROM once
    UNION ALL SELECT 'genre_silver', origin = 'file' FROM genre_entries WHERE origin IN ('file', 'line')
    UNION ALL SELECT 'movie_genre', bool_or(origin = 'file') FROM genre_entries WHERE origin IN ('file', 'line')
              GROUP BY movie_id, title, genre_id, genre_name
)
SELECT table_name, count(*) FILTER (before) AS rows_before, count(before) AS rows_after
FROM unnest([
    'bronze', 'movie_silver', 'budget_silver', 'budget_quarantine', 'language_silver', 'genre_silver', 'movie_genre'
]) AS names(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
