SELECT movie_id, title, overview, int_budget AS budget, int_revenue AS revenue, int_runtime AS runtime,
       price::FLOAT AS price
FROM new_documents WHERE int_runtime >= 0
