SELECT entry_id AS genre_id, usual_name AS genre_name, count(DISTINCT trimmed_name) AS spellings, count(*) AS entries,
       count(*) - count(trimmed_name) AS blank_entries, count(DISTINCT id) AS movie_count
FROM genre_entries LEFT JOIN usual_genre_names USING (entry_id)
WHERE origin = 'bronze' AND entry_id IS NOT NULL
GROUP BY entry_id, usual_name
