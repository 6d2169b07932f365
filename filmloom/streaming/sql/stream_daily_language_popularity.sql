SELECT poll_date, original_language, count(*) AS poll_count, count(DISTINCT id) AS movie_count,
       avg(popularity) FILTER (popularity > 0) AS avg_popularity
FROM ${distinct_polls}
WHERE id IS NOT NULL AND delay_hours <= 48
GROUP BY ALL
