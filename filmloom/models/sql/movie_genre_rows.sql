SELECT movie_id, tconst,
       CAST(generate_subscripts(string_split(genres, ','), 1) AS INTEGER) AS genre_no,
       unnest(string_split(genres, ',')) AS genre, popularity, vote_count
FROM raw_movies JOIN raw_titles ON title = primary_title
