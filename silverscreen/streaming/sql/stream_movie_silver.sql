SELECT movie_id, title, int_budget AS budget, int_revenue AS revenue, abs_runtime AS runtime, int_runtime < 0 AS repaired
FROM new_documents WHERE int_runtime IS NOT NULL
