WITH marks AS (
    SELECT load_date, count(*) AS row_count, max(release_date) AS last_processed_date,
           lag(max(release_date)) OVER (ORDER BY load_date) AS previous_mark,
           max(max(release_date)) OVER (ORDER BY load_date) AS highest_mark
    FROM movie_batches
    GROUP BY load_date
)
SELECT load_date, row_count, last_processed_date, previous_mark,
       coalesce(last_processed_date < previous_mark, false) AS moved_back, highest_mark,
       count(*) FILTER (release_date <= previous_mark) AS rows_behind_mark
FROM marks JOIN movie_batches USING (load_date)
GROUP BY ALL
