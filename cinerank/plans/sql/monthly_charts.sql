WITH votes AS (
  SELECT DISTINCT date_trunc('month', make_timestamp(rated_epoch * 1000000))::DATE AS month, movie_id, user_id FROM movie_ratings
  WHERE user_id BETWEEN 1 AND 2147483647 AND movie_id BETWEEN 1 AND 2147483647
    AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)
    AND rated_epoch > 0 AND rated_epoch * 1000000 <= epoch_us(ingested_at)
),
ranked AS (
  SELECT v.month, c.movie_id, c.title, count(*) AS n_users,
    row_number() OVER (PARTITION BY v.month ORDER BY count(*) DESC, c.movie_id) AS rank
  FROM votes v JOIN movie_catalog c ON c.movie_id = v.movie_id GROUP BY v.month, c.movie_id, c.title
)
SELECT r.month, r.rank::INT AS rank, r.movie_id, r.title, r.n_users, p.rank::INT AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.movie_id = r.movie_id AND p.month + INTERVAL 1 MONTH = r.month WHERE r.rank <= 10
