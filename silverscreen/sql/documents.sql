-- Every document from any input, with its fields as delivered and as silver converts them.
SELECT *, movies.id AS id, movies.title AS title, movies.overview AS overview, movies.budget AS budget,
       movies.revenue AS revenue, movies.runtime AS runtime, movies.price AS price,
       movies.originallanguage AS originallanguage, movies.genres AS genres,
       TRY_CAST(movies.id AS INTEGER) AS movie_id,
       TRY_CAST(trunc(movies.budget) AS INTEGER) AS int_budget,
       TRY_CAST(trunc(movies.revenue) AS INTEGER) AS int_revenue,
       TRY_CAST(movies.runtime AS INTEGER) AS int_runtime,
       TRY_CAST(abs(movies.runtime::HUGEINT) AS INTEGER) AS abs_runtime,
       CASE WHEN int_budget < 1000000 THEN 1000000 ELSE int_budget END AS floored_budget,
       list_sort(list_distinct([g.id FOR g IN coalesce(movies.genres, [])])) AS genre_ids
FROM (
    SELECT 'bronze' AS origin, datasource, make_timestamp(epoch_us(ingesttime)) AS arrived, movies, status
    FROM movie_bronze
    UNION ALL BY NAME
    SELECT * FROM parsed_documents
)
