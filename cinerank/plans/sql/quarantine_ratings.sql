SELECT user_id, movie_id, rating, rated_epoch, ingested_at,
       CASE WHEN user_id IS NULL OR user_id < 1 OR user_id > 2147483647 THEN 'user_id'
            WHEN movie_id IS NULL OR movie_id < 1 OR movie_id > 2147483647 THEN 'movie_id'
            ELSE 'rating' END AS reason
FROM movie_ratings
WHERE NOT coalesce(user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
      AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2), false)
