SELECT genre_id, count(*) AS genre_rows, sum(copies)::BIGINT AS joined_rows,
       count(DISTINCT (e.movie_id, e.title, genre_name)) AS bridge_rows
FROM genre_entries AS e JOIN new_documents AS d ON e.movies IS NOT DISTINCT FROM d.movies
WHERE e.origin = 'bronze' AND e.status = 'new'
GROUP BY genre_id
