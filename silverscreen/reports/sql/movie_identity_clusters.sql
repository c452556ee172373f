WITH RECURSIVE traits AS (
    SELECT DISTINCT id, abs(runtime::HUGEINT) AS minutes, unnest(['title', 'overview']) AS kind,
           unnest([lower(trim(title, ' ')), lower(trim(overview, ' '))]) AS wording
    FROM bronze WHERE id IS NOT NULL AND runtime <> 0
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY minutes, kind, wording) AS hub FROM traits WHERE wording <> ''
), links AS (
    SELECT id, hub AS other FROM spokes UNION SELECT hub, id FROM spokes
), reached AS (
    SELECT id, id AS start FROM bronze WHERE id IS NOT NULL
    UNION
    SELECT other, start FROM reached JOIN links USING (id) WHERE other > start
)
SELECT id, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size FROM reached GROUP BY id
