-- Each key of the six models after each load, with its tracked values and its number of rows.
SELECT *, count(*) AS copies
FROM (
    SELECT 'popularity_by_language' AS history, load_date, original_language AS key_text,
           count(*) AS row_count, avg(popularity) AS measure
    FROM ${staging_after_each_load} GROUP BY ALL
    UNION ALL
    SELECT 'movies_by_release_year', load_date, CAST(year(release_date) AS VARCHAR),
           count(*), avg(popularity)
    FROM ${staging_after_each_load} GROUP BY ALL
    UNION ALL
    SELECT unnest(['vote_count_by_genre', 'popular_genres', 'movies_by_genre']), load_date, genre,
           unnest([NULL, movie_count, movie_count]), unnest([avg_vote_count, avg_popularity, NULL])
    FROM ${genres_after_each_load}
    UNION ALL
    SELECT 'top_10', load_date, CAST(movie_id AS VARCHAR), NULL, popularity
    FROM ${top_10_after_each_load}
)
GROUP BY ALL
