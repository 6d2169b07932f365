WITH declared (table_name, column_name) AS (
    SELECT 'raw_movies', unnest(['movie_id', 'title', 'release_date', 'original_language'])
    UNION ALL SELECT 'raw_titles', unnest(['tconst', 'primary_title', 'genres'])
    UNION ALL SELECT 'movie_batches', unnest(['movie_id', 'title'])
    UNION ALL SELECT 'listing_polls', unnest(['poll_id', 'id'])
), cells (table_name, column_name, cell) AS (
    SELECT 'raw_movies', 'movie_id', CAST(movie_id AS VARCHAR) FROM raw_movies
    UNION ALL SELECT 'raw_movies', 'title', title FROM raw_movies
    UNION ALL SELECT 'raw_movies', 'release_date', CAST(release_date AS VARCHAR) FROM raw_movies
    UNION ALL SELECT 'raw_movies', 'original_language', original_language FROM raw_movies
    UNION ALL SELECT 'raw_titles', 'tconst', tconst FROM raw_titles
    UNION ALL SELECT 'raw_titles', 'primary_title', primary_title FROM raw_titles
    UNION ALL SELECT 'raw_titles', 'genres', genres FROM raw_titles
    UNION ALL SELECT 'movie_batches', 'movie_id', CAST(movie_id AS VARCHAR) FROM movie_batches
    UNION ALL SELECT 'movie_batches', 'title', title FROM movie_batches
    UNION ALL SELECT 'listing_polls', 'poll_id', CAST(poll_id AS VARCHAR) FROM listing_polls
    UNION ALL SELECT 'listing_polls', 'id', CAST(id AS VARCHAR) FROM listing_polls
), findings AS (
    SELECT table_name, column_name, 'not_null' AS check_name, 1 AS held_by
    FROM cells WHERE cell IS NULL
    UNION ALL
    SELECT table_name, column_name, 'unique', count(*)
    FROM cells WHERE cell IS NOT NULL GROUP BY table_name, column_name, cell HAVING count(*) > 1
)
SELECT table_name, column_name, check_name, count(held_by) AS failures,
       CAST(coalesce(sum(held_by), 0) AS BIGINT) AS failing_rows, count(held_by) = 0 AS passed
FROM (SELECT *, unnest(['not_null', 'unique']) AS check_name FROM declared)
LEFT JOIN findings USING (table_name, column_name, check_name)
GROUP BY ALL
