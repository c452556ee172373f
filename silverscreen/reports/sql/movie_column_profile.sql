WITH cells AS (
    SELECT unnest(range(9)) AS place,
           unnest([id::VARCHAR, title, overview, (budget + 0)::VARCHAR, (revenue + 0)::VARCHAR, runtime::VARCHAR,
                   (price + 0)::VARCHAR, originallanguage, to_json(genres)::VARCHAR]) AS cell,
           unnest([id, length(title), length(overview), budget, revenue, runtime,
                   price, length(originallanguage), len(genres)]) AS measure
    FROM bronze
), fields AS (
    SELECT unnest(range(9)) AS place,
           unnest(['id', 'title', 'overview', 'budget', 'revenue', 'runtime', 'price', 'originallanguage', 'genres'])
               AS field_name
)
SELECT field_name, count(cells.place) - count(cell) AS null_rows, count(cell) AS filled_rows,
       count(DISTINCT cell) AS distinct_values,
       min(measure) FILTER (isfinite(measure)) AS smallest, max(measure) FILTER (isfinite(measure)) AS largest
FROM fields LEFT JOIN cells ON cells.place = fields.place
GROUP BY field_name
