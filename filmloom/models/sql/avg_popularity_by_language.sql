SELECT original_language, avg(popularity) AS avg_popularity, count(*) AS movie_count
FROM ${staging_movies}
GROUP BY ALL
ORDER BY avg_popularity DESC
