SELECT movie_id, state.*, valid_from,
       lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from) AS valid_to
FROM ${chained_versions}
WHERE state IS DISTINCT FROM was
