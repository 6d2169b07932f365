-- Every model's keys before the batches (run 1) and after them (run 2): how many rows hold the
-- key, and whether its tracked values differ from those of the run before.
WITH staged AS (
    SELECT *
    FROM (
        SELECT 1 AS run_no, * FROM raw_movies
        UNION ALL BY NAME
        SELECT 2 AS run_no, * FROM ${movie_batch_upsert}
    ) LEFT JOIN raw_titles ON title = primary_title
), genres AS (
    SELECT run_no, genre, CAST(count(*) AS VARCHAR) AS movies, avg(popularity) AS popularity,
           avg(vote_count) AS votes
    FROM (SELECT *, unnest(string_split(genres, ',')) AS genre FROM staged)
    GROUP BY ALL
), top_rows AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY run_no ORDER BY popularity DESC, movie_id) <= 10
), keyed (history, run_no, row_key, exact, mean, held_by) AS (
    SELECT 'movies', run_no, CAST(movie_id AS VARCHAR), CAST(json_array(
        title, release_date, original_language, vote_count, vote_average, popularity
    ) AS VARCHAR), CAST(NULL AS DOUBLE), count(*) FROM staged GROUP BY ALL
    UNION ALL
    SELECT 'popularity_by_language', run_no, original_language, CAST(count(*) AS VARCHAR),
           avg(popularity), 1 FROM staged GROUP BY ALL
    UNION ALL SELECT 'vote_count_by_genre', run_no, genre, '', votes, 1 FROM genres
    UNION ALL SELECT 'popular_genres', run_no, genre, movies, popularity, 1 FROM genres
    UNION ALL SELECT 'movies_by_genre', run_no, genre, movies, NULL, 1 FROM genres
    UNION ALL
    SELECT 'movies_by_release_year', run_no, CAST(year(release_date) AS VARCHAR),
           CAST(count(*) AS VARCHAR), avg(popularity), 1 FROM staged GROUP BY ALL
    UNION ALL
    SELECT 'top_10', run_no, CAST(movie_id AS VARCHAR), CAST(popularity AS VARCHAR), NULL, count(*)
    FROM top_rows GROUP BY ALL
)
SELECT history, run_no, row_key, held_by,
       exact IS DISTINCT FROM lag(exact) OVER runs OR coalesce(
           abs(mean - lag(mean) OVER runs) > 1e-9 * abs(mean),
           mean IS DISTINCT FROM lag(mean) OVER runs
       ) AS differs
FROM keyed
WINDOW runs AS (PARTITION BY history, row_key ORDER BY run_no)
