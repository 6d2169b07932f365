-- Each movie's newest poll.
SELECT *, min(polled_at) OVER (PARTITION BY id) AS first_polled_at
FROM ${distinct_polls}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC) = 1
