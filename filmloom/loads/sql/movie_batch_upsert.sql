WITH loaded AS (
    SELECT * EXCLUDE (seq, load_date), load_date AS last_load_date
    FROM movie_batches
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY load_date DESC, seq DESC) = 1
)
SELECT * FROM loaded
UNION ALL BY NAME
SELECT * FROM raw_movies ANTI JOIN loaded USING (movie_id)
