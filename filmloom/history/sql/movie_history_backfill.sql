SELECT movie_id, state.*, valid_from,
       lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT movie_id, valid_from, struct_pack(
        movie_title := title, release_date, original_language, vote_count, vote_average, popularity
    ) AS state
    FROM ${movies_after_each_load} JOIN ${snapshot_times} USING (load_date)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY movie_id ORDER BY valid_from)
)
