SELECT timezone('UTC', date_trunc('hour', timezone('UTC', landed_at))) AS landed_hour,
       count(*) AS row_count,
       count(*) FILTER (delay > 24 * 3600e6) AS late_rows,
       count(reasons) AS faulty_rows,
       max(delay) // 1000000 AS max_delay_seconds
FROM (SELECT *, epoch_us(landed_at) - epoch_us(polled_at) AS delay FROM listing_polls)
LEFT JOIN ${movie_record_quarantine} USING (poll_id)
GROUP BY ALL
