-- The whole movie table as it stands after each weekly load.
SELECT loads.load_date, written.* EXCLUDE (load_date, seq)
FROM (SELECT DISTINCT load_date FROM movie_batches) AS loads
JOIN (SELECT * FROM raw_movies UNION ALL BY NAME SELECT * FROM movie_batches) AS written
  ON written.load_date IS NULL OR written.load_date <= loads.load_date
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loads.load_date, movie_id ORDER BY written.load_date DESC NULLS LAST, seq DESC
) = 1
