SELECT genre_code, coalesce(genre_name, CAST(genre_code AS VARCHAR)) AS genre_name,
       genre_names.genre_name IS NOT NULL AS known, count(poll_id) AS poll_count,
       count(DISTINCT id) AS movie_count, min(polled_at) AS first_seen
FROM (
    SELECT poll_id, id, polled_at, CAST(unnest(list_distinct(genre_ids)) AS BIGINT) AS genre_code
    FROM ${distinct_polls}
)
FULL JOIN genre_names USING (genre_code)
GROUP BY genre_code, genre_names.genre_name
