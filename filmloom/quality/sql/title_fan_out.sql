SELECT title, count(DISTINCT movie_id) AS movie_count, count(DISTINCT tconst) AS title_count,
       count(*) AS staging_rows, count(*) - count(DISTINCT movie_id) AS extra_rows,
       max(popularity) AS max_popularity
FROM raw_movies JOIN raw_titles ON title = primary_title
GROUP BY title
HAVING count(DISTINCT tconst) > 1
