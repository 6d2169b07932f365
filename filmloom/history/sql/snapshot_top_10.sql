SELECT *, lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT movie_id, movie_title, release_date, popularity, valid_from
    FROM (SELECT DISTINCT * FROM ${top_10_after_each_load}) JOIN ${snapshot_times} USING (load_date)
    QUALIFY popularity
        IS DISTINCT FROM lag(popularity) OVER (PARTITION BY movie_id ORDER BY valid_from)
)
