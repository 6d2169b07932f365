WITH records AS (
    SELECT unnest(results) AS record FROM ${api_pages}
), delivered AS (
    SELECT field_name, json_type(record, '$."' || field_name || '"') = 'NULL' AS is_null
    FROM (SELECT record, unnest(json_keys(record)) AS field_name FROM records)
), declarations AS (
    SELECT true AS is_declared, unnest([
        'id', 'title', 'original_title', 'original_language', 'overview', 'release_date',
        'genre_ids', 'popularity', 'vote_average', 'vote_count', 'adult', 'video', 'poster_path',
        'backdrop_path'
    ]) AS field_name
)
SELECT field_name, count(is_declared) > 0 AS declared,
       count(*) FILTER (NOT is_null) AS with_value, count(*) FILTER (is_null) AS with_null,
       (SELECT count(*) FROM records) - count(is_null) AS missing
FROM delivered FULL JOIN declarations USING (field_name)
GROUP BY field_name
