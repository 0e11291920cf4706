SELECT host_id, metric, ts, to_timestamp(floor(second / 300) * 300) AS bucket_start, value AS metric_value
FROM series_values WINDOW bucket AS (PARTITION BY host_id, metric, floor(second / 300))
QUALIFY 1 IN (
  row_number() OVER (bucket ORDER BY ts), row_number() OVER (bucket ORDER BY ts DESC),
  row_number() OVER (bucket ORDER BY value, ts), row_number() OVER (bucket ORDER BY value DESC, ts)
)
