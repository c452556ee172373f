SELECT movie_id, title, overview, int_budget AS budget, int_revenue AS revenue, abs_runtime AS runtime,
       price::FLOAT AS price
FROM delivered_once WHERE int_runtime IS NOT NULL
