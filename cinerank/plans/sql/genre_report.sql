WITH genres AS (
  SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movie_catalog)
  WHERE genre <> ''
),
votes AS (
  SELECT user_id, movie_id, rating FROM movie_ratings
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) AND rated_epoch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, ingested_at DESC, rating DESC) = 1
)
SELECT g.genre, count(DISTINCT g.movie_id) AS n_movies, count(v.user_id) AS n_votes,
  count(DISTINCT v.user_id) AS n_users, avg(v.rating) AS mean_rating
FROM genres g LEFT JOIN votes v ON v.movie_id = g.movie_id GROUP BY g.genre
