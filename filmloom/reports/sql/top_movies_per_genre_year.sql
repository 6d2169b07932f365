SELECT genre, CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(row_number() OVER (
           PARTITION BY genre, year(release_date) ORDER BY popularity DESC, movie_id
       ) AS INTEGER) AS place,
       movie_id, title AS movie_title, popularity
FROM raw_movies JOIN ${distinct_movie_genres} USING (movie_id)
QUALIFY place <= 10
