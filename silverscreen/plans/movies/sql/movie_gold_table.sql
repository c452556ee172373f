SELECT id, title, originallanguage, revenue,
       abs_runtime AS runtime, coalesce(movies.runtime < 0, false) AS runtime_repaired,
       floored_budget AS budget, coalesce(int_budget < 1000000, false) AS budget_repaired,
       coalesce(array_to_string(genre_ids, ','), '') AS genre_ids
FROM current_movies
