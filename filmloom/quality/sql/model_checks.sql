SELECT *, failures = 0 AS passed
FROM (
    SELECT 'not_null' AS check_name, 'top_10_most_popular_movies' AS model,
           'movie_id' AS column_name, count(*) - count(movie_id) AS failures
    FROM ${top_10_most_popular_movies}
    UNION ALL
    SELECT 'unique', 'top_10_most_popular_movies', 'movie_id', count(movie_id)
    FROM (SELECT movie_id FROM ${top_10_most_popular_movies} GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'not_null', 'most_popular_genres', 'genre_name', count(*) - count(genre_name)
    FROM ${most_popular_genres}
    UNION ALL
    SELECT 'not_null', 'avg_popularity_by_language', 'original_language',
           count(*) - count(original_language)
    FROM ${avg_popularity_by_language}
)
