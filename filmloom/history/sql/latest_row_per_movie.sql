SELECT id AS movie_id, poll_id, title AS movie_title, release_day AS release_date,
       original_language, vote_count, vote_average, popularity
FROM ${distinct_polls}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY release_day DESC NULLS LAST, polled_at DESC, poll_id DESC
) = 1
