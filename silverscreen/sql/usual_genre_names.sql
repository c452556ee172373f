-- The most frequent name of each genre in bronze.
SELECT entry_id, trimmed_name AS usual_name
FROM genre_entries
WHERE origin = 'bronze' AND trimmed_name IS NOT NULL
GROUP BY entry_id, trimmed_name
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY count(*) DESC, trimmed_name) = 1
