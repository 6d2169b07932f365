-- The records of complete runs that have an id and a recent release date.
SELECT *,
       CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(release_date AS DATE) END AS release_day
FROM ${api_page_scan}
JOIN (SELECT DISTINCT run_id, page_no, run_at FROM api_responses) USING (run_id, page_no)
WHERE id IS NOT NULL AND epoch_us(CAST(release_day + 7 AS TIMESTAMP)) >= epoch_us(run_at)
