SELECT movie_id, title AS movie_title, floored_budget AS budget, int_budget < 1000000 AS repaired,
       CASE WHEN min(ingesttime) < TIMESTAMP '2024-02-12' THEN 1 ELSE 2 END AS load_run
FROM bronze
WHERE status = 'new' AND int_budget IS NOT NULL
GROUP BY movies, movie_id, title, floored_budget, int_budget
