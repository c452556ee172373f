SELECT movie_id, title, abs_runtime AS runtime,
       CASE WHEN bool_or(status = 'new' AND int_runtime >= 0) THEN 'clean' ELSE 'repaired' END AS origin
FROM bronze
WHERE status = 'quarantined' OR (status = 'new' AND int_runtime IS NOT NULL)
GROUP BY movies, movie_id, title, abs_runtime
