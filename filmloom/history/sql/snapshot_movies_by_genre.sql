SELECT *, lead(valid_from) OVER (PARTITION BY genre ORDER BY valid_from) AS valid_to
FROM (
    SELECT genre, movie_count, valid_from
    FROM ${genres_after_each_load} JOIN ${snapshot_times} USING (load_date)
    QUALIFY movie_count
        IS DISTINCT FROM lag(movie_count) OVER (PARTITION BY genre ORDER BY valid_from)
)
