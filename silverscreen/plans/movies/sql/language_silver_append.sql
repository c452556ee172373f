SELECT movie_id, title AS movie_title, originallanguage
FROM delivered_once AS d ANTI JOIN bronze AS b ON d.movies IS NOT DISTINCT FROM b.movies
