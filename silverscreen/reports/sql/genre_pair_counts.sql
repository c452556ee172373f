WITH bridge AS (
    SELECT id, entry_id, count(*) OVER (PARTITION BY entry_id) AS movie_count
    FROM genre_entries WHERE origin = 'bronze' AND id IS NOT NULL AND entry_id IS NOT NULL GROUP BY id, entry_id
)
SELECT a.entry_id AS genre_a, b.entry_id AS genre_b, count(*) AS shared_movies,
       a.movie_count AS movies_a, b.movie_count AS movies_b,
       count(*) / (a.movie_count + b.movie_count - count(*)) AS overlap
FROM bridge AS a JOIN bridge AS b ON a.id = b.id AND a.entry_id < b.entry_id
GROUP BY a.entry_id, b.entry_id, a.movie_count, b.movie_count
