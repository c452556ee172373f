SELECT *, if(int_value IS NULL, 'overflow', 'fraction') AS loss
FROM (
    SELECT id, title, unnest(['id', 'budget', 'revenue', 'runtime']) AS field_name,
           unnest([id::DOUBLE, budget, revenue, runtime::DOUBLE]) AS raw_value,
           unnest([movie_id, int_budget, int_revenue, int_runtime]) AS int_value
    FROM (SELECT DISTINCT ON (movies) * FROM bronze)
)
WHERE raw_value IS DISTINCT FROM int_value
