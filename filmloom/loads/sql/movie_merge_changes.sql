WITH written AS (
    SELECT *, count(*) OVER (PARTITION BY load_date, movie_id) AS batch_rows
    FROM (SELECT * FROM raw_movies UNION ALL BY NAME SELECT * FROM movie_batches)
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, movie_id ORDER BY seq DESC) = 1
), compared AS (
    SELECT *, concat_ws(',',
        CASE WHEN title IS DISTINCT FROM was.title THEN 'title' END,
        CASE WHEN release_date IS DISTINCT FROM was.release_date THEN 'release_date' END,
        CASE WHEN original_language IS DISTINCT FROM was.original_language
             THEN 'original_language' END,
        CASE WHEN popularity IS DISTINCT FROM was.popularity THEN 'popularity' END,
        CASE WHEN vote_average IS DISTINCT FROM was.vote_average THEN 'vote_average' END,
        CASE WHEN vote_count IS DISTINCT FROM was.vote_count THEN 'vote_count' END,
        CASE WHEN genre_ids IS DISTINCT FROM was.genre_ids THEN 'genre_ids' END
    ) AS differing
    FROM (
        SELECT *, lag(written) OVER (PARTITION BY movie_id ORDER BY load_date NULLS FIRST) AS was
        FROM written
    )
)
SELECT load_date, movie_id,
       CASE WHEN was.movie_id IS NULL THEN 'insert'
            WHEN differing <> '' THEN 'update'
            ELSE 'unchanged' END AS action,
       CASE WHEN was.movie_id IS NULL THEN '' ELSE differing END AS changed_columns,
       batch_rows, was.popularity AS old_popularity, popularity AS new_popularity
FROM compared
WHERE load_date IS NOT NULL
