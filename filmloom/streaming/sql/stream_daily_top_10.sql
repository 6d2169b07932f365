SELECT poll_date,
       CAST(row_number() OVER (PARTITION BY poll_date ORDER BY popularity DESC, id) AS INTEGER)
           AS place,
       id AS movie_id, title AS movie_title, popularity
FROM (
    SELECT * FROM ${distinct_polls}
    WHERE id IS NOT NULL AND popularity > 0
    QUALIFY row_number() OVER (PARTITION BY poll_date, id ORDER BY polled_at DESC, poll_id DESC) = 1
)
QUALIFY place <= 10
