WITH weeks AS (
    SELECT n, DATE '2024-06-02' + CAST(7 * n AS INTEGER) AS sunday,
           timezone('UTC', sunday + INTERVAL 12 HOUR) AS moment
    FROM range(26) AS numbers (n)
), visible AS (
    SELECT *
    FROM weeks JOIN movie_versions
      ON valid_from <= moment AND (valid_to IS NULL OR valid_to > moment)
    QUALIFY row_number() OVER (PARTITION BY n, movie_id ORDER BY valid_from DESC) = 1
), listed AS (
    SELECT *, row_number() OVER (PARTITION BY n ORDER BY popularity DESC, movie_id) AS place
    FROM visible
    WHERE popularity IS NOT NULL
    QUALIFY place <= 10
), streaks AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id, streak) AS streak_length
    FROM (SELECT *, n - row_number() OVER (PARTITION BY movie_id ORDER BY n) AS streak FROM listed)
)
SELECT movie_id, CAST(count(*) AS INTEGER) AS weeks_listed,
       CAST(min(place) AS INTEGER) AS best_place, min(sunday) AS first_week,
       max(sunday) AS last_week, CAST(max(streak_length) AS INTEGER) AS longest_streak
FROM streaks
GROUP BY movie_id
