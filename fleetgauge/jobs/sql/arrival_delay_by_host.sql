SELECT host_id, count(*) AS n_samples, min(delay) AS min_delay_ms,
       list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS median_delay_ms,
       list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_delay_ms,
       max(delay) AS max_delay_ms, count(*) FILTER (ts < newest_ts) AS n_out_of_order
FROM (
  SELECT *, floor((epoch_us(arrival_ts) - epoch_us(ts)) / 1000)::BIGINT AS delay,
         max(ts) OVER (PARTITION BY host_id ORDER BY arrival_ts, sample_id) AS newest_ts
  FROM (SELECT DISTINCT * FROM machine_samples WHERE host_id IS NOT NULL)
)
GROUP BY host_id
