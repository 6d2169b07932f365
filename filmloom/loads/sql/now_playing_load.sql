WITH listed AS (
    SELECT id AS movie_id, title, release_day AS release_date, original_language,
           popularity, vote_average, vote_count
    FROM ${distinct_polls}
    WHERE region_code = 'US' AND id IS NOT NULL AND year(release_day) = year(poll_date)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT listed.*, genre_ids FROM listed LEFT JOIN raw_movies USING (movie_id)
UNION ALL BY NAME
SELECT * FROM raw_movies ANTI JOIN listed USING (movie_id)
