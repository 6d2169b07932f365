SELECT poll_id, id, polled_at, landed_at,
       CASE WHEN delay_hours > 24 THEN 'late' ELSE 'on_time' END AS lane
FROM ${distinct_polls}
