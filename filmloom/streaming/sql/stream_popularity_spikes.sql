WITH peaks AS (
    SELECT id AS movie_id, poll_date, max(popularity) AS peak
    FROM ${distinct_polls}
    WHERE id IS NOT NULL AND popularity > 0 AND delay_hours <= 48
    GROUP BY ALL
)
SELECT today.*, avg(earlier.peak) AS baseline, CAST(count(*) AS INTEGER) AS baseline_days
FROM peaks AS today JOIN peaks AS earlier
  ON today.movie_id = earlier.movie_id AND today.poll_date - earlier.poll_date BETWEEN 1 AND 7
GROUP BY ALL
HAVING baseline_days >= 3 AND today.peak > 3 * baseline
