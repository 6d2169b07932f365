WITH observed AS (
    SELECT id AS movie_id, polled_at AS valid_from, struct_pack(
        movie_title := title, release_date := release_day, original_language, vote_count,
        vote_average, popularity
    ) AS state
    FROM ${distinct_polls}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, polled_at ORDER BY poll_id DESC) = 1
)
SELECT movie_id, state.*, valid_from,
       lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT * FROM observed
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY movie_id ORDER BY valid_from)
)
