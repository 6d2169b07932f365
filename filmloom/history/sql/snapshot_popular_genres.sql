SELECT *, lead(valid_from) OVER (PARTITION BY genre_name ORDER BY valid_from) AS valid_to
FROM (
    SELECT genre AS genre_name, movie_count, avg_popularity, valid_from
    FROM ${genres_after_each_load} JOIN ${snapshot_times} USING (load_date)
    WINDOW runs AS (PARTITION BY genre ORDER BY valid_from)
    QUALIFY movie_count IS DISTINCT FROM lag(movie_count) OVER runs
         OR abs(avg_popularity - lag(avg_popularity) OVER runs) > 1e-9 * abs(avg_popularity)
)
