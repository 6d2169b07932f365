WITH sets AS ${canonical_genres}, by_title AS (
    SELECT DISTINCT movie_id, unnest(genre_set) AS genre, false AS falls_back
    FROM raw_movies JOIN raw_titles ON title = primary_title JOIN sets ON genre_text = genres
), by_movie AS (
    SELECT movie_id, unnest(genre_set) AS genre, true AS falls_back
    FROM raw_movies JOIN sets ON genre_text = genre_ids ANTI JOIN by_title USING (movie_id)
)
SELECT genre, count(*) AS movie_count, count(*) FILTER (falls_back) AS from_fallback,
       avg(popularity) AS avg_popularity, avg(vote_count) AS avg_vote_count
FROM raw_movies LEFT JOIN (SELECT * FROM by_title UNION ALL SELECT * FROM by_movie) USING (movie_id)
GROUP BY genre
