SELECT keep_mode, src_partition, src_offset, host_id, batch_id, row_key, doc, recovered, 1 = row_number() OVER (
  PARTITION BY keep_mode, host_id, row_key ORDER BY batch_id DESC, src_partition DESC, src_offset DESC) AS is_current
FROM (
  SELECT 'all' AS keep_mode, * FROM lenient_outcomes WHERE is_valid
  UNION ALL
  SELECT 'first', * FROM lenient_outcomes WHERE is_valid
  QUALIFY row_number() OVER (PARTITION BY host_id, batch_id ORDER BY src_partition, src_offset) = 1
)
