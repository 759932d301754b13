SELECT movie_id::INT AS movie_id, title, genres FROM movie_catalog WHERE movie_id BETWEEN 1 AND 2147483647
