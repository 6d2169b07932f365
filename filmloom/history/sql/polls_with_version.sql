WITH covering AS (
    SELECT poll_id, valid_from, versions.popularity AS stored_popularity
    FROM listing_polls JOIN movie_versions AS versions ON id = movie_id
    WHERE valid_from <= polled_at AND (valid_to IS NULL OR valid_to > polled_at)
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY valid_from DESC) = 1
)
SELECT poll_id, id AS movie_id, polled_at, valid_from,
       (epoch_us(polled_at) - epoch_us(valid_from)) // 1000000 AS age_seconds,
       stored_popularity, popularity AS polled_popularity
FROM ${distinct_polls} LEFT JOIN covering USING (poll_id)
