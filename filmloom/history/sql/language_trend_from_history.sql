WITH months AS (
    SELECT make_date(2024, n, 1) AS month_start,
           timezone('UTC', CAST(month_start AS TIMESTAMP)) AS moment
    FROM range(7, 13) AS numbers (n)
)
SELECT month_start, original_language, count(*) AS movie_count, avg(popularity) AS avg_popularity
FROM (
    SELECT *
    FROM months JOIN movie_versions
      ON valid_from <= moment AND (valid_to IS NULL OR valid_to > moment)
    QUALIFY row_number() OVER (PARTITION BY moment, movie_id ORDER BY valid_from DESC) = 1
)
GROUP BY ALL
