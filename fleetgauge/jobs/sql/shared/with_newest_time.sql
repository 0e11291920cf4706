SELECT *, max(ts) OVER (PARTITION BY host_id ORDER BY arrival_ts, src_partition, src_offset
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts
FROM topic_samples
