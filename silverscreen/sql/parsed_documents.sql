-- The documents of all deliveries and feed lines, as structs.
SELECT origin, file_name, record_no, arrived, CASE WHEN json_type(doc) = 'OBJECT' THEN {
    id: CASE WHEN json_type(doc, '$.Id') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.Id' AS BIGINT) END,
    title: doc ->> '$.Title',
    overview: doc ->> '$.Overview',
    budget: CASE WHEN json_type(doc, '$.Budget') <> 'VARCHAR' THEN TRY_CAST(doc ->> '$.Budget' AS DOUBLE) END,
    revenue: CASE WHEN json_type(doc, '$.Revenue') <> 'VARCHAR' THEN TRY_CAST(doc ->> '$.Revenue' AS DOUBLE) END,
    runtime: CASE WHEN json_type(doc, '$.RunTime') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.RunTime' AS BIGINT) END,
    price: CASE WHEN json_type(doc, '$.Price') <> 'VARCHAR' THEN TRY_CAST(doc ->> '$.Price' AS DOUBLE) END,
    originallanguage: doc ->> '$.OriginalLanguage',
    genres: CASE WHEN json_type(doc, '$.genres') = 'ARRAY' THEN [
        CASE WHEN json_type(g) = 'OBJECT' THEN {
            id: CASE WHEN json_type(g, '$.id') LIKE '%BIGINT' THEN TRY_CAST(g ->> '$.id' AS BIGINT) END,
            name: g ->> '$.name'
        } END FOR g IN json_extract(doc, '$.genres[*]')
    ] END
} END AS movies
FROM (
    SELECT 'file' AS origin, file_name, generate_subscripts(elements, 1) AS record_no, modified_at AS arrived,
           unnest(elements) AS doc
    FROM landing_files WHERE picked
    UNION ALL
    SELECT 'line', NULL, line_id, sent_at, doc FROM feed_lines WHERE doc IS NOT NULL
)
