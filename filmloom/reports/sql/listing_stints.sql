WITH days AS (
    SELECT id AS movie_id, region_code, poll_date, count(*) AS polls,
           max(popularity) FILTER (popularity > 0) AS peak,
           coalesce(poll_date - lag(poll_date) OVER (
               PARTITION BY id, region_code ORDER BY poll_date
           ) > 7, true) AS begins
    FROM ${distinct_polls}
    WHERE id IS NOT NULL
    GROUP BY id, region_code, poll_date
)
SELECT movie_id, region_code, first_day, max(poll_date) AS last_day,
       CAST(count(*) AS INTEGER) AS days_seen, CAST(sum(polls) AS BIGINT) AS poll_count,
       max(peak) AS peak_popularity
FROM (
    SELECT *, max(poll_date) FILTER (begins) OVER (
        PARTITION BY movie_id, region_code ORDER BY poll_date
    ) AS first_day
    FROM days
)
GROUP BY ALL
