SELECT DISTINCT movie_id, genre FROM ${movie_genre_rows}
