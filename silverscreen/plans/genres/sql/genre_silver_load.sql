SELECT genre_id, genre_name, movie_id, movie_title FROM genre_entries WHERE origin = 'bronze' AND status = 'new'
