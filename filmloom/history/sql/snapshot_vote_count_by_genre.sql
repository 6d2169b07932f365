SELECT *, lead(valid_from) OVER (PARTITION BY genre ORDER BY valid_from) AS valid_to
FROM (
    SELECT genre, avg_vote_count, valid_from
    FROM ${genres_after_each_load} JOIN ${snapshot_times} USING (load_date)
    WINDOW runs AS (PARTITION BY genre ORDER BY valid_from)
    QUALIFY (avg_vote_count IS NULL) IS DISTINCT FROM lag(avg_vote_count IS NULL) OVER runs
         OR abs(avg_vote_count - lag(avg_vote_count) OVER runs) > 1e-9 * abs(avg_vote_count)
)
