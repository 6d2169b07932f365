SELECT *, lead(valid_from) OVER (PARTITION BY release_year ORDER BY valid_from) AS valid_to
FROM (
    SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS total_movies,
           avg(popularity) AS avg_popularity, valid_from
    FROM ${staging_after_each_load} JOIN ${snapshot_times} USING (load_date)
    GROUP BY release_year, valid_from
    WINDOW runs AS (PARTITION BY release_year ORDER BY valid_from)
    QUALIFY total_movies IS DISTINCT FROM lag(total_movies) OVER runs
         OR abs(avg_popularity - lag(avg_popularity) OVER runs) > 1e-9 * abs(avg_popularity)
)
