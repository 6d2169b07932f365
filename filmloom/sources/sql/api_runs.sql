-- Each run's pages, and whether it is complete.
SELECT *, bad_pages = 0 AND pages_missing = 0 AS complete
FROM (
    SELECT run_id,
           count(*) AS pages_landed,
           count(*) - count(total_pages) AS bad_pages,
           max(expected) AS pages_expected,
           greatest(coalesce(max(expected), 0), 0)
               - count(*) FILTER (page_no BETWEEN 1 AND expected) AS pages_missing
    FROM (SELECT *, max(total_pages) OVER (PARTITION BY run_id) AS expected FROM ${api_pages})
    GROUP BY run_id
)
