SELECT CAST(row_number() OVER (ORDER BY popularity DESC, movie_id) AS INTEGER) AS place,
       movie_id, title AS movie_title, release_date, popularity,
       (SELECT count(*) FROM raw_titles WHERE primary_title = title) AS title_matches,
       (
           SELECT coalesce(string_agg(genre, ',' ORDER BY genre), '')
           FROM ${distinct_movie_genres} AS named
           WHERE named.movie_id = leaders.movie_id AND genre <> ''
       ) AS genres
FROM (SELECT * FROM raw_movies ORDER BY popularity DESC, movie_id LIMIT 10) AS leaders
