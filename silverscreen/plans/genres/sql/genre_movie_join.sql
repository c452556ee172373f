SELECT DISTINCT ON (movies, genre_id, genre_name)
       genre_id, genre_name, movie_id, title, int_budget AS budget, int_revenue AS revenue, int_runtime AS runtime
FROM genre_entries WHERE origin = 'bronze' AND status = 'new' AND int_runtime >= 0
