SELECT id AS movie_id, poll_id, polled_at, first_polled_at, title, release_day AS release_date,
       original_language, popularity, vote_average, vote_count
FROM ${latest_polls}
