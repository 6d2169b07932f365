SELECT 'listing_polls' AS table_name, 'id' AS column_name, 'raw_movies' AS parent,
       count(id) AS row_count,
       count(DISTINCT id) FILTER (movie_id IS NULL) AS dangling_values,
       count(id) FILTER (movie_id IS NULL) AS dangling_rows
FROM listing_polls LEFT JOIN raw_movies ON id = movie_id
UNION ALL
SELECT 'movie_versions', 'movie_id', 'raw_movies', count(*),
       count(DISTINCT movie_id) FILTER (raw_movies.movie_id IS NULL),
       count(*) FILTER (raw_movies.movie_id IS NULL)
FROM movie_versions LEFT JOIN raw_movies USING (movie_id)
UNION ALL
SELECT 'match_labels', 'movie_id', 'raw_movies', count(*),
       count(DISTINCT movie_id) FILTER (raw_movies.movie_id IS NULL),
       count(*) FILTER (raw_movies.movie_id IS NULL)
FROM match_labels LEFT JOIN raw_movies USING (movie_id)
UNION ALL
SELECT 'match_labels', 'tconst', 'raw_titles', count(*),
       count(DISTINCT tconst) FILTER (raw_titles.tconst IS NULL),
       count(*) FILTER (raw_titles.tconst IS NULL)
FROM match_labels LEFT JOIN raw_titles USING (tconst)
