SELECT genre, count(*) AS movie_count FROM ${movie_genre_rows} GROUP BY ALL
