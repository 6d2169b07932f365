SELECT primary_title, genres, movie_id, title AS movie_title, release_date, original_language,
       vote_count, vote_average, popularity
FROM raw_movies LEFT JOIN raw_titles ON title = primary_title
