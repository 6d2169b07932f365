WITH extracts AS (
    SELECT run_id, count(*) AS records FROM ${api_page_scan} GROUP BY ALL
), transforms AS (
    SELECT run_id, count(*) AS kept, count(DISTINCT id) AS movies
    FROM ${recent_api_records}
    GROUP BY ALL
)
SELECT runs.*, coalesce(records, 0) AS extracted, coalesce(kept, 0) AS transformed,
       coalesce(movies, 0) AS distinct_movies
FROM ${api_runs} AS runs
LEFT JOIN extracts USING (run_id)
LEFT JOIN transforms USING (run_id)
