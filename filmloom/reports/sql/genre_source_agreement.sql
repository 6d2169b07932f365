WITH sets AS ${canonical_genres}, named AS (
    SELECT api.genre_set AS from_api, dump.genre_set AS from_dump,
           unnest(list_distinct(api.genre_set || dump.genre_set)) AS genre
    FROM raw_movies
    JOIN raw_titles ON title = primary_title
    JOIN sets AS api ON api.genre_text = genre_ids
    JOIN sets AS dump ON dump.genre_text = genres
)
SELECT genre,
       count(*) FILTER (list_contains(from_api, genre) AND list_contains(from_dump, genre))
           AS in_both,
       count(*) FILTER (NOT list_contains(from_dump, genre)) AS api_only,
       count(*) FILTER (NOT list_contains(from_api, genre)) AS dump_only,
       in_both / count(*) AS agreement
FROM named
GROUP BY genre
