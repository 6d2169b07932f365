WITH published AS (
    SELECT load_date, count(*) AS movies, sum(vote_count) AS votes,
           avg(popularity) AS avg_popularity
    FROM ${movies_after_each_load}
    GROUP BY ALL
), merged AS (
    SELECT load_date, count(*) FILTER (action = 'insert') AS inserts,
           count(*) FILTER (action <> 'insert') AS updates
    FROM ${movie_merge_changes}
    GROUP BY ALL
)
SELECT load_date, CAST(row_number() OVER (ORDER BY load_date) AS INTEGER) AS load_no,
       coalesce(movies, 0) AS movie_count, coalesce(inserts, 0) AS inserted,
       coalesce(updates, 0) AS updated, CAST(coalesce(votes, 0) AS BIGINT) AS total_votes,
       avg_popularity
FROM (SELECT DISTINCT load_date FROM movie_batches)
LEFT JOIN published USING (load_date)
LEFT JOIN merged USING (load_date)
