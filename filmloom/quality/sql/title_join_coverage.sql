SELECT original_language, release_year, count(*) AS movie_count,
       count(*) FILTER (matches = 0) AS unmatched,
       count(*) FILTER (matches = 1) AS single_match,
       count(*) FILTER (matches > 1) AS multi_match,
       count(*) FILTER (genre_texts > 0) AS with_genres,
       CAST(sum(greatest(matches, 1)) AS BIGINT) AS staging_rows,
       count(*) FILTER (matches > 0) / count(*) AS match_rate
FROM (
    SELECT movie_id, original_language, CAST(year(release_date) AS INTEGER) AS release_year,
           count(tconst) AS matches, count(genres) AS genre_texts
    FROM raw_movies LEFT JOIN raw_titles ON title = primary_title
    GROUP BY ALL
)
GROUP BY ALL
