SELECT *
FROM (VALUES
    ('movies', 'staging_movies'),
    ('popularity_by_language', 'avg_popularity_by_language'),
    ('vote_count_by_genre', 'avg_vote_count_by_genre'),
    ('popular_genres', 'most_popular_genres'),
    ('movies_by_genre', 'movies_by_genre'),
    ('movies_by_release_year', 'movies_by_release_year'),
    ('top_10', 'top_10_most_popular_movies')
) AS names (history, model)
