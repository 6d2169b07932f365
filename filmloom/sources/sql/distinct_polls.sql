-- Each poll once, with its release date as release_day if that is readable.
SELECT DISTINCT *,
       CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND release_date NOT LIKE '0000%'
            THEN TRY_CAST(release_date AS DATE) END AS release_day,
       CAST(make_timestamp(epoch_us(polled_at)) AS DATE) AS poll_date,
       (epoch_us(landed_at) - epoch_us(polled_at)) / 3600e6 AS delay_hours
FROM listing_polls
