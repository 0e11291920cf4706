SELECT host_id, to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600) AS hour_start, count(*) AS n_samples,
       count(*) FILTER (shared) AS n_kept_shared, count(*) FILTER (own) AS n_kept_own, max(busy) AS peak_busy,
       max(busy) FILTER (shared) AS peak_busy_shared, max(busy) FILTER (own) AS peak_busy_own
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY src_partition, src_offset) = 1 AS shared,
         row_number() OVER (PARTITION BY batch_id, host_id ORDER BY src_partition, src_offset) = 1 AS own
  FROM topic_samples
)
GROUP BY 1, 2
