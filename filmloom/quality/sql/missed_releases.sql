WITH loads AS (SELECT DISTINCT load_date FROM movie_batches)
SELECT id AS movie_id, title, release_day AS release_date, first_polled_at,
       CASE WHEN release_day IS NULL THEN 'no_date'
            WHEN NOT EXISTS (SELECT 1 FROM loads WHERE load_date >= release_day) THEN 'not_due'
            WHEN NOT EXISTS (
                SELECT 1 FROM loads WHERE load_date BETWEEN release_day AND release_day + 7
            ) THEN 'no_load'
            ELSE 'not_delivered' END AS reason
FROM ${latest_polls} AS listed
ANTI JOIN (SELECT movie_id FROM raw_movies UNION SELECT movie_id FROM movie_batches)
  ON id = movie_id
