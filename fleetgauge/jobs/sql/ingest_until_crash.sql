WITH batches AS (
  SELECT *, NOT is_valid AND NOT is_noise AS is_bad, count(*) FILTER (is_valid) OVER (PARTITION BY run_id, batch_id) n_samples
  FROM lenient_outcomes JOIN consumer_runs ON started_ts <= arrival_ts AND coalesce(arrival_ts < stopped_ts, true)
  QUALIFY row_number() OVER (PARTITION BY run_id, batch_id ORDER BY is_noise, is_valid, src_partition, src_offset) = 1
), judged AS (
  SELECT *, min(batch_id) FILTER (is_bad) OVER (PARTITION BY run_id) AS crashed_at,
         CASE WHEN batch_id > crashed_at THEN 'lost' WHEN is_bad THEN 'crashed'
              WHEN is_valid THEN 'written' ELSE 'empty' END AS status
  FROM batches
)
SELECT run_id, batch_id, status, n_samples,
       if(status IN ('written', 'crashed'), src_partition, NULL) AS src_partition,
       if(status IN ('written', 'crashed'), src_offset, NULL) AS src_offset, if(status = 'written', doc, NULL) AS doc
FROM judged
