WITH present AS (
    SELECT movie_id, struct_pack(
        movie_title := title, release_date, original_language, vote_count, vote_average, popularity
    ) AS fresh
    FROM raw_movies
), continued AS (
    SELECT movie_id, state.*, valid_from,
           CASE WHEN valid_to IS NULL AND fresh IS NOT NULL AND state IS DISTINCT FROM fresh
                THEN TIMESTAMPTZ '2024-12-01 00:30:00+00' ELSE valid_to END AS valid_to
    FROM ${chained_versions} LEFT JOIN present USING (movie_id)
)
SELECT * FROM continued
UNION ALL
SELECT movie_id, fresh.*, TIMESTAMPTZ '2024-12-01 00:30:00+00', NULL
FROM present ANTI JOIN (SELECT movie_id FROM continued WHERE valid_to IS NULL) USING (movie_id)
