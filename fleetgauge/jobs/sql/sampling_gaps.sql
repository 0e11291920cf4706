SELECT host_id, lag(ts) OVER w AS last_seen, ts AS next_seen, second - lag(second) OVER w - 1 AS missing_seconds
FROM series WINDOW w AS (PARTITION BY host_id ORDER BY ts) QUALIFY missing_seconds > 0
