SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS total_movies,
       avg(popularity) AS avg_popularity
FROM ${staging_movies}
GROUP BY ALL
ORDER BY release_year DESC NULLS FIRST
