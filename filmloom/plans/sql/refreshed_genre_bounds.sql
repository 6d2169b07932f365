-- Genre popularity after both loads, with every filled popularity at its lowest and its highest.
SELECT genre_name, count(*) AS movie_count, avg(coalesce(popularity, 1)) AS lowest,
       avg(coalesce(popularity, 10)) AS highest
FROM (
    SELECT popularity, unnest(string_split(genres, ',')) AS genre_name
    FROM ${loaded_movies_unfilled} JOIN ${title_dump_load} ON title = primary_title
)
GROUP BY ALL
