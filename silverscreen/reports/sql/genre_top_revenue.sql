SELECT genre_id, row_number() OVER (PARTITION BY genre_id ORDER BY revenue DESC, id)::INTEGER AS revenue_rank,
       id, title, revenue
FROM (SELECT unnest(genre_ids) AS genre_id, id, title, revenue FROM current_movies)
WHERE isfinite(revenue) AND revenue > 0
QUALIFY revenue_rank <= 10
