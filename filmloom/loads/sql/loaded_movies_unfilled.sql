-- The movie table after the API load, with null where the load fills in a measure.
WITH loaded AS (
    SELECT id AS movie_id, title, release_day AS release_date, original_language,
           CASE WHEN popularity > 0 THEN popularity END AS popularity,
           CASE WHEN vote_average > 0 THEN vote_average END AS vote_average,
           CASE WHEN vote_count > 0 THEN vote_count END AS vote_count,
           coalesce(array_to_string(
               [coalesce(names[code], CAST(code AS VARCHAR)) FOR code IN genre_ids], ','
           ), '') AS genre_ids,
           run_id
    FROM ${recent_api_records},
         (SELECT map_from_entries(list((genre_code, genre_name))) AS names FROM genre_names)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY run_at DESC, run_id DESC, page_no DESC, result_no DESC
    ) = 1
)
SELECT * FROM loaded
UNION ALL BY NAME
SELECT * FROM raw_movies ANTI JOIN loaded USING (movie_id)
