SELECT *, batch_id = max(batch_id) OVER (PARTITION BY row_key) AS is_current
FROM (
  SELECT batch_id, src_partition, src_offset, run_id, ts, row_key
  FROM topic_samples JOIN consumer_runs ON started_ts <= arrival_ts AND arrival_ts < coalesce(stopped_ts, 'infinity')
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY src_partition, src_offset, run_id) = 1
)
