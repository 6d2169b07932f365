-- Each response once. total_pages is null for a bad page.
SELECT *,
       CASE WHEN json_type(body, 'total_pages') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> 'total_pages' AS INTEGER) END AS total_pages,
       CASE WHEN json_type(body, 'results') = 'ARRAY'
            THEN json_extract(body, '$.results[*]') END AS results
FROM (
    SELECT DISTINCT run_id, page_no, run_at,
           CASE WHEN http_status = 200 AND json_valid(body_json) THEN body_json END AS body
    FROM api_responses
)
