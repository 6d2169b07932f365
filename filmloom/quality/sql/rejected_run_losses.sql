WITH delivered AS (
    SELECT run_id, run_at, TRY_CAST(record ->> 'id' AS BIGINT) AS movie_id,
           CASE WHEN regexp_full_match(record ->> 'release_date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(record ->> 'release_date' AS DATE) END AS release_day
    FROM (SELECT *, unnest(results) AS record FROM ${api_pages})
)
SELECT movie_id, max(release_day) AS release_date, count(DISTINCT run_id) AS rejected_runs,
       max(run_at) AS last_run_at, movie_id IN (SELECT movie_id FROM raw_movies) AS is_stored
FROM delivered
ANTI JOIN ${recent_api_records} AS loaded ON id = movie_id
WHERE movie_id IS NOT NULL AND epoch_us(CAST(release_day + 7 AS TIMESTAMP)) >= epoch_us(run_at)
GROUP BY movie_id
