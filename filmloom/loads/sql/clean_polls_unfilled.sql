-- The cleaned polls, with null where cleaning fills in a measure.
SELECT poll_id, id AS movie_id, title, release_day AS release_date, original_language,
       CASE WHEN popularity > 0 THEN popularity END AS popularity,
       CASE WHEN vote_average > 0 THEN vote_average END AS vote_average,
       CASE WHEN vote_count > 0 THEN vote_count END AS vote_count,
       coalesce(array_to_string(
           [coalesce(names[code], CAST(code AS VARCHAR)) FOR code IN genre_ids], ','
       ), '') AS genre_ids,
       coalesce(popularity <= 0, true) AS popularity_filled,
       coalesce(vote_average <= 0, true) AS vote_average_filled,
       coalesce(vote_count <= 0, true) AS vote_count_filled
FROM ${distinct_polls},
     (SELECT map_from_entries(list((genre_code, genre_name))) AS names FROM genre_names)
WHERE id IS NOT NULL AND epoch_us(CAST(release_day + 7 AS TIMESTAMP)) >= epoch_us(polled_at)
