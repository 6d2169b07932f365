SELECT *, lead(valid_from) OVER (PARTITION BY original_language ORDER BY valid_from) AS valid_to
FROM (
    SELECT original_language, avg(popularity) AS avg_popularity, count(*) AS movie_count, valid_from
    FROM ${staging_after_each_load} JOIN ${snapshot_times} USING (load_date)
    GROUP BY original_language, valid_from
    WINDOW runs AS (PARTITION BY original_language ORDER BY valid_from)
    QUALIFY movie_count IS DISTINCT FROM lag(movie_count) OVER runs
         OR abs(avg_popularity - lag(avg_popularity) OVER runs) > 1e-9 * abs(avg_popularity)
)
