SELECT load_date, genre AS genre_name, movie_count, avg_popularity FROM ${genres_after_each_load}
