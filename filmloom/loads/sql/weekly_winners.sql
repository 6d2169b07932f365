-- For each weekly load and movie that it observes: the observation whose values are then stored.
WITH pages AS (
    SELECT DISTINCT run_id, page_no, run_at, total_pages, results,
           CAST(date_trunc('week', landed_at + INTERVAL 1410 MINUTE) AS DATE) + 6 AS due
    FROM ${api_pages} JOIN api_responses USING (run_id, page_no, run_at)
), so_far AS (
    SELECT pages.*, load_date, max(total_pages) OVER (PARTITION BY run_id, load_date) AS expected
    FROM pages JOIN (SELECT DISTINCT run_id, due AS load_date FROM pages) USING (run_id)
    WHERE due <= load_date
), merged_runs AS (
    SELECT run_id, load_date
    FROM so_far
    GROUP BY run_id, load_date
    HAVING count(total_pages) = count(*)
       AND count(*) FILTER (page_no BETWEEN 1 AND expected) = greatest(max(expected), 0)
    QUALIFY load_date = min(load_date) OVER (PARTITION BY run_id)
), records AS (
    SELECT * EXCLUDE (results), unnest(results) AS record, generate_subscripts(results, 1) AS place
    FROM so_far JOIN merged_runs USING (run_id, load_date)
), observations AS (
    SELECT load_date, TRY_CAST(record ->> 'id' AS BIGINT) AS movie_id, record ->> 'title' AS title,
           'api' AS source, run_id AS source_id, run_at AS seen_at, page_no, place
    FROM records
    WHERE regexp_full_match(record ->> 'release_date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND epoch_us(CAST(TRY_CAST(record ->> 'release_date' AS DATE) + 7 AS TIMESTAMP))
          >= epoch_us(run_at)
    UNION ALL
    SELECT CAST(date_trunc('week', landed_at + INTERVAL 1410 MINUTE) AS DATE) + 6, id, title,
           'listing', poll_id, polled_at, 0, 0
    FROM ${distinct_polls}
    WHERE region_code = 'US' AND year(release_day) = year(poll_date)
)
SELECT loads.load_date, movie_id, title, source, source_id
FROM (SELECT DISTINCT load_date, movie_id FROM observations) AS loads
JOIN observations USING (movie_id)
WHERE observations.load_date <= loads.load_date
QUALIFY row_number() OVER (
    PARTITION BY loads.load_date, movie_id
    ORDER BY seen_at DESC, source DESC, source_id DESC, page_no DESC, place DESC
) = 1
