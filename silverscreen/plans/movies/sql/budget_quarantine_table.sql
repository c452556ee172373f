SELECT movie_id, title AS movie_title, int_budget AS budget FROM new_documents WHERE int_budget < 1000000
