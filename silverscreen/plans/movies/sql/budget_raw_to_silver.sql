SELECT movie_id, title AS movie_title, floored_budget AS budget FROM delivered_once WHERE int_budget IS NOT NULL
