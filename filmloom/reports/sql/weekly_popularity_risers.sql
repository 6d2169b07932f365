WITH closing AS (
    SELECT CAST(date_trunc('week', poll_date) AS DATE) AS week_start, id AS movie_id, popularity
    FROM ${distinct_polls}
    WHERE id IS NOT NULL AND popularity > 0
    QUALIFY row_number() OVER (
        PARTITION BY week_start, id ORDER BY polled_at DESC, poll_id DESC
    ) = 1
)
SELECT week_start,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movie_id) AS INTEGER)
           AS place,
       movie_id, popularity, previous_popularity, gain
FROM (
    SELECT later.*, earlier.popularity AS previous_popularity,
           later.popularity - earlier.popularity AS gain
    FROM closing AS later JOIN closing AS earlier
      ON later.movie_id = earlier.movie_id AND later.week_start = earlier.week_start + 7
)
WHERE gain > 0
QUALIFY place <= 10
