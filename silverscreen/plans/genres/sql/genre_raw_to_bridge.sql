SELECT DISTINCT movie_id, movie_title, genre_id, genre_name FROM genre_entries WHERE origin = 'file'
