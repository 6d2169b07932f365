SELECT *
FROM movie_versions
WHERE valid_from <= TIMESTAMPTZ '2024-10-06 00:30:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-10-06 00:30:00+00')
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY valid_from DESC) = 1
