SELECT genre_id, count(*) AS movie_count, sum(floored_budget)::BIGINT AS total_budget, sum(earned) AS total_revenue,
       median(earned / floored_budget) AS median_return
FROM (
    SELECT unnest(genre_ids) AS genre_id, floored_budget,
           CASE WHEN isfinite(revenue) AND revenue > 0 THEN revenue END AS earned
    FROM current_movies
)
GROUP BY genre_id
