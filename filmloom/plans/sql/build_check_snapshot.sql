WITH built AS (
    SELECT run_no, model, CAST(coalesce(sum(held_by), 0) AS BIGINT) AS row_count,
           count(held_by) FILTER (
               row_key IS NULL AND history IN ('popularity_by_language', 'popular_genres', 'top_10')
               OR held_by > 1 AND history = 'top_10'
           ) AS failures,
           count(held_by) AS all_keys, count(*) FILTER (differs) AS changed_keys
    FROM (SELECT *, unnest([1, 2]) AS run_no FROM ${snapshot_names})
    LEFT JOIN ${model_keys_around_batches} USING (history, run_no)
    GROUP BY ALL
), gated AS (
    SELECT *, sum(failures) OVER (PARTITION BY run_no) = 0 AS snapshot_taken,
           sum(failures) FILTER (run_no = 1) OVER () = 0 AS first_taken
    FROM built
)
SELECT run_no, model, row_count, failures, snapshot_taken,
       CASE WHEN NOT snapshot_taken THEN 0
            WHEN first_taken THEN changed_keys
            ELSE all_keys END AS versions_added
FROM gated
