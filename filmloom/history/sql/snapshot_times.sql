-- When the snapshots after each load are taken.
SELECT DISTINCT load_date, timezone('UTC', load_date + INTERVAL 30 MINUTE) AS valid_from
FROM movie_batches
