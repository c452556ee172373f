-- All columns but ingesttime, which is the time of the run.
SELECT 'landing.example' AS datasource, 'new' AS status, id, title, overview, budget, revenue, runtime, price,
       originallanguage, len(genres)::INTEGER AS genre_count
FROM delivered
