WITH members AS (
    SELECT DISTINCT grouped_by,
           CASE WHEN contains(grouped_by, 'g') THEN genre END AS genre,
           CASE WHEN contains(grouped_by, 'l') THEN original_language END AS original_language,
           CASE WHEN contains(grouped_by, 'y') THEN CAST(year(release_date) AS INTEGER) END
               AS release_year,
           movie_id, popularity, vote_count
    FROM (
        SELECT *, unnest(['', 'g', 'l', 'y', 'gl', 'gy', 'ly', 'gly']) AS grouped_by FROM raw_movies
    )
    LEFT JOIN ${distinct_movie_genres} USING (movie_id)
)
SELECT grouped_by, genre, original_language, release_year, count(*) AS movie_count,
       avg(popularity) AS avg_popularity, avg(vote_count) AS avg_vote_count
FROM members
GROUP BY ALL
