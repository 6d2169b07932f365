WITH staged AS (
    SELECT load_date, count(*) AS staged_rows,
           count(DISTINCT movie_id) FILTER (original_language IS NULL) AS no_language
    FROM ${staging_after_each_load}
    GROUP BY ALL
), repeated AS (
    SELECT load_date, count(*) AS repeated_ids
    FROM (
        SELECT load_date, movie_id FROM ${top_10_after_each_load} GROUP BY ALL HAVING count(*) > 1
    )
    GROUP BY ALL
)
SELECT load_date, coalesce(staged_rows, 0) AS staging_rows,
       coalesce(no_language, 0) AS null_language_movies,
       coalesce(repeated_ids, 0) AS repeated_top_ids,
       null_language_movies + repeated_top_ids = 0 AS snapshot_allowed
FROM (SELECT DISTINCT load_date FROM movie_batches)
LEFT JOIN staged USING (load_date)
LEFT JOIN repeated USING (load_date)
