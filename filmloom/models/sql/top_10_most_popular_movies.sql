SELECT movie_id, movie_title, release_date, popularity
FROM ${staging_movies}
ORDER BY popularity DESC, movie_id
LIMIT 10
