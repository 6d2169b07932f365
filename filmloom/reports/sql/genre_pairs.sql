WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS genre_movies
    FROM (
        SELECT DISTINCT movie_id, popularity, unnest(string_split(genre_ids, ',')) AS genre
        FROM raw_movies
    )
    WHERE genre <> ''
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count,
       avg(a.popularity) AS avg_popularity,
       count(*) * (SELECT count(DISTINCT movie_id) FROM listed)
           / (max(a.genre_movies) * max(b.genre_movies)) AS lift
FROM listed AS a JOIN listed AS b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre
