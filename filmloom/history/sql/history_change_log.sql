SELECT movie_id, valid_from AS changed_at,
       concat_ws(',',
           CASE WHEN movie_title IS DISTINCT FROM was.movie_title THEN 'movie_title' END,
           CASE WHEN release_date IS DISTINCT FROM was.release_date THEN 'release_date' END,
           CASE WHEN original_language IS DISTINCT FROM was.original_language
                THEN 'original_language' END,
           CASE WHEN vote_count IS DISTINCT FROM was.vote_count THEN 'vote_count' END,
           CASE WHEN vote_average IS DISTINCT FROM was.vote_average THEN 'vote_average' END,
           CASE WHEN popularity IS DISTINCT FROM was.popularity THEN 'popularity' END
       ) AS changed_columns,
       CAST(release_date - was.release_date AS INTEGER) AS release_shift_days,
       CAST(vote_count AS BIGINT) - was.vote_count AS vote_count_change,
       popularity - was.popularity AS popularity_change
FROM ${chained_versions}
WHERE was IS NOT NULL AND state IS DISTINCT FROM was
