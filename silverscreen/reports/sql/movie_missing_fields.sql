SELECT concat_ws(',',
           CASE WHEN movie_id IS NULL THEN 'movie_id' END,
           CASE WHEN title IS NULL THEN 'title' END,
           CASE WHEN overview IS NULL THEN 'overview' END,
           CASE WHEN int_budget IS NULL THEN 'budget' END,
           CASE WHEN int_revenue IS NULL THEN 'revenue' END,
           CASE WHEN int_runtime IS NULL THEN 'runtime' END,
           CASE WHEN price IS NULL OR isnan(price) THEN 'price' END
       ) AS missing_fields,
       sum(copies)::BIGINT AS total_rows, count(*) AS distinct_rows
FROM new_documents GROUP BY missing_fields
