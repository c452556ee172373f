SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(member.value::VARCHAR, '-?[0-9]+') THEN 'integer'
            WHEN member.type = 'DOUBLE' THEN 'decimal' ELSE lower(member.type) END AS json_type,
       count(*) AS document_count, count(DISTINCT file_name) AS file_count, min(modified_at) AS first_seen,
       member.key IN ('Id', 'Title', 'Overview', 'Budget', 'Revenue', 'RunTime', 'Price', 'OriginalLanguage', 'genres')
           AS is_known
FROM (SELECT file_name, modified_at, unnest(elements) AS doc FROM landing_files WHERE picked),
     LATERAL json_each(doc) AS member
WHERE json_type(doc) = 'OBJECT'
GROUP BY ALL
