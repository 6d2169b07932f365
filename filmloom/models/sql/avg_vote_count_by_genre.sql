SELECT genre, avg(vote_count) AS avg_vote_count FROM ${movie_genre_rows} GROUP BY ALL
