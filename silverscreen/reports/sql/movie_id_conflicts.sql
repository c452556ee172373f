SELECT id, count(DISTINCT movies) AS versions, count(*) AS bronze_rows, concat_ws(',',
           CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END,
           CASE WHEN count(DISTINCT [overview]) > 1 THEN 'overview' END,
           CASE WHEN count(DISTINCT [budget]) > 1 THEN 'budget' END,
           CASE WHEN count(DISTINCT [revenue]) > 1 THEN 'revenue' END,
           CASE WHEN count(DISTINCT [runtime]) > 1 THEN 'runtime' END,
           CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END,
           CASE WHEN count(DISTINCT [originallanguage]) > 1 THEN 'originallanguage' END,
           CASE WHEN count(DISTINCT [genres]) > 1 THEN 'genres' END
       ) AS differing_fields
FROM bronze WHERE id IS NOT NULL GROUP BY id HAVING versions > 1
