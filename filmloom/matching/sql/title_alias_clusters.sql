WITH RECURSIVE records AS (
    SELECT 'title:' || tconst AS record_key, unnest([primary_title, original_title]) AS name
    FROM ${dump_fields}
    WHERE well_formed AND title_type = 'movie' AND tconst IS NOT NULL
    UNION
    SELECT 'movie:' || movie_id, nullif(title, '') FROM raw_movies
), aliases AS (
    SELECT DISTINCT a.name, b.name AS other
    FROM records AS a JOIN records AS b ON a.record_key = b.record_key AND a.name <> b.name
), reached (name, reached_key) AS (
    SELECT name, min(record_key) FROM records WHERE name IS NOT NULL GROUP BY name
    UNION
    SELECT other, reached_key FROM reached JOIN aliases USING (name)
)
SELECT *, count(*) OVER (PARTITION BY cluster_key) AS cluster_size
FROM (
    SELECT record_key, coalesce(min(reached_key), record_key) AS cluster_key
    FROM records LEFT JOIN reached USING (name)
    GROUP BY record_key
)
