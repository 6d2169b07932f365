WITH counted AS (
    SELECT * FROM listing_polls
    WHERE id IS NOT NULL AND popularity > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT genre_name, count(*) AS movie_count, avg(popularity) AS avg_popularity
FROM (
    SELECT popularity, unnest(string_split(genres, ',')) AS genre_name
    FROM counted JOIN raw_titles ON title = primary_title
)
GROUP BY ALL
