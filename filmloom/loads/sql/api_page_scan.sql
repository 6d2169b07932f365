SELECT run_id, page_no, CAST(result_no AS INTEGER) AS result_no,
       TRY_CAST(record ->> 'id' AS BIGINT) AS id,
       record ->> 'title' AS title,
       record ->> 'original_title' AS original_title,
       record ->> 'original_language' AS original_language,
       record ->> 'overview' AS overview,
       record ->> 'release_date' AS release_date,
       TRY_CAST(record -> 'genre_ids' AS INTEGER[]) AS genre_ids,
       TRY_CAST(record ->> 'popularity' AS DOUBLE) AS popularity,
       TRY_CAST(record ->> 'vote_average' AS DOUBLE) AS vote_average,
       TRY_CAST(record ->> 'vote_count' AS INTEGER) AS vote_count,
       TRY_CAST(record ->> 'adult' AS BOOLEAN) AS adult,
       TRY_CAST(record ->> 'video' AS BOOLEAN) AS video,
       record ->> 'poster_path' AS poster_path,
       record ->> 'backdrop_path' AS backdrop_path
FROM (
    SELECT run_id, page_no, unnest(results) AS record, generate_subscripts(results, 1) AS result_no
    FROM ${api_pages}
    WHERE run_id IN (SELECT run_id FROM ${api_runs} WHERE complete)
)
