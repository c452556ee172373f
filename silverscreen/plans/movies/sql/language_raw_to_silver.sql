SELECT movie_id, title AS movie_title, originallanguage FROM delivered_once
