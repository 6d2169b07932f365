SELECT genre AS genre_name, count(*) AS movie_count, avg(popularity) AS avg_popularity
FROM ${movie_genre_rows}
GROUP BY ALL
ORDER BY avg_popularity DESC
