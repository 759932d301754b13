SELECT user_id, movie_id, count(*) AS n_votes FROM movie_ratings WHERE movie_id IS NOT NULL GROUP BY user_id, movie_id
