WITH weeks AS (
    SELECT load_date, CAST(coalesce(sum(copies), 0) AS BIGINT) AS built, count(copies) FILTER (
        key_text IS NULL AND history IN ('popularity_by_language', 'popular_genres', 'top_10')
        OR copies > 1 AND history = 'top_10'
    ) AS failures
    FROM ${snapshot_times} LEFT JOIN ${model_states_by_load} USING (load_date)
    GROUP BY load_date
), states AS (
    FROM ${model_states_by_load}
    UNION ALL BY NAME
    SELECT 'movies' AS history, load_date, CAST(movie_id AS VARCHAR) AS key_text, struct_pack(
        title, release_date, original_language, vote_count, vote_average, popularity
    ) AS state
    FROM ${movies_after_each_load}
), versions AS (
    SELECT load_date
    FROM states SEMI JOIN (FROM weeks WHERE failures = 0) USING (load_date)
    WINDOW earlier AS (PARTITION BY history, key_text ORDER BY load_date)
    QUALIFY row_number() OVER earlier = 1
         OR lag(row_count) OVER earlier IS DISTINCT FROM row_count
         OR lag(state) OVER earlier IS DISTINCT FROM state
         OR (lag(measure) OVER earlier IS NULL) != (measure IS NULL)
         OR abs(lag(measure) OVER earlier - measure)
            > if(history = 'top_10', 0, 1e-9 * abs(measure))
)
SELECT load_date, unnest([1, 2, 3, 4, 5]) AS step_no,
       unnest(['build', 'snapshot', 'check', 'snapshot', 'snapshot']) AS command,
       unnest(['ok', 'refused']
              || if(failures = 0, ['ok', 'ok', 'ok'], ['failed', 'refused', 'refused'])) AS status,
       unnest([built, 0, failures, coalesce(added, 0), 0]) AS result_count
FROM weeks
LEFT JOIN (SELECT load_date, count(*) AS added FROM versions GROUP BY load_date) USING (load_date)
