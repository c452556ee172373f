SELECT DISTINCT id, entry_id AS genre_id, usual_name AS genre_name,
       if(usual_name IS NULL, 'unknown', 'repaired') AS outcome
FROM genre_entries LEFT JOIN usual_genre_names USING (entry_id)
WHERE origin = 'bronze' AND status = 'new' AND id IS NOT NULL AND entry_id IS NOT NULL AND trimmed_name IS NULL
