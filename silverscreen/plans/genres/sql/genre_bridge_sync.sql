SELECT id, entry_id AS genre_id, if(min(origin) = 'file', 'insert', 'delete') AS change_kind
FROM genre_entries
WHERE origin IN ('bronze', 'file') AND entry_id IS NOT NULL AND id IN (SELECT id FROM delivered)
GROUP BY id, entry_id
HAVING count(DISTINCT origin) = 1
