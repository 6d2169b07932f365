SELECT poll_id, id AS movie_id, title, release_day AS release_date, popularity,
       CAST(release_day + 7 AS TIMESTAMP) >= TIMESTAMP '2024-12-15 12:00:00' AS passes_recency
FROM ${distinct_polls}
WHERE region_code = 'US' AND release_day BETWEEN DATE '2024-12-08' AND DATE '2024-12-15'
