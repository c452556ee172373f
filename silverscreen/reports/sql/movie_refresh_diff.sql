WITH sides AS (
    SELECT id, bool_or(origin = 'bronze') AS in_old, bool_or(origin = 'file') AS in_new
    FROM documents WHERE origin IN ('bronze', 'file') AND id IS NOT NULL GROUP BY id, movies
)
SELECT id,
       CASE WHEN NOT bool_or(in_old) THEN 'added' WHEN NOT bool_or(in_new) THEN 'removed'
            WHEN bool_and(in_old AND in_new) THEN 'same' ELSE 'changed' END AS change_kind,
       count(*) FILTER (in_old) AS old_documents, count(*) FILTER (in_new) AS new_documents,
       count(*) FILTER (in_old AND in_new) AS shared_documents
FROM sides GROUP BY id
