WITH probes AS MATERIALIZED (
    SELECT movie_id, lower(title) AS probe_text,
           regexp_replace(lower(title), '[^ -~]', '?', 'g') AS rough_probe,
           length(lower(title)) + unnest([-2, -1, 0, 1, 2]) AS target_length
    FROM raw_movies ANTI JOIN raw_titles ON title = primary_title
    WHERE length(lower(title)) >= 8
), targets AS MATERIALIZED (
    SELECT tconst, lower(primary_title) AS target_text,
           regexp_replace(lower(primary_title), '[^ -~]', '?', 'g') AS rough_target,
           length(lower(primary_title)) AS target_length
    FROM raw_titles
    WHERE length(lower(primary_title)) >= 8
), roughly_near AS MATERIALIZED (
    SELECT movie_id, tconst,
           string_split(probe_text, '') AS probe, string_split(target_text, '') AS target
    FROM probes JOIN targets USING (target_length)
    WHERE levenshtein(rough_probe, rough_target) <= 2
    -- Keeps the optimizer from computing the costly exact distance for all pairs.
    OFFSET 0
)
SELECT movie_id, tconst, distance
FROM (
    -- The edit distance works on bytes, so each pair's code points are numbered first.
    SELECT movie_id, tconst, list_distinct(probe || target) AS alphabet,
           CAST(levenshtein(
               array_to_string([chr(list_position(alphabet, point)) FOR point IN probe], ''),
               array_to_string([chr(list_position(alphabet, point)) FOR point IN target], '')
           ) AS INTEGER) AS distance
    FROM roughly_near
)
WHERE distance <= 2
