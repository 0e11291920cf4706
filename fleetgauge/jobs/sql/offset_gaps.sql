SELECT topic, src_partition, lag(src_offset) OVER w + 1 AS first_missing, src_offset - 1 AS last_missing,
       src_offset - lag(src_offset) OVER w - 1 AS n_missing, lag(arrival_ts) OVER w AS before_ts, arrival_ts AS after_ts
FROM topic_messages WINDOW w AS (PARTITION BY topic, src_partition ORDER BY src_offset)
QUALIFY n_missing > 0
