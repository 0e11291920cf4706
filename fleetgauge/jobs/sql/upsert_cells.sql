WITH written AS (
  SELECT host_id, row_key, 'gnl' AS family, unnest([<<'{qualifier}'>>]) AS qualifier,
         unnest([<<printf('%08X', {column}::BIGINT & 4294967295)>>]) AS value_hex, true AS is_new
  FROM (
    SELECT * FROM topic_samples QUALIFY row_number() OVER (
      PARTITION BY host_id, row_key ORDER BY batch_id DESC, src_partition DESC, src_offset DESC) = 1
  )
  UNION ALL
  SELECT host_id, row_key, family, qualifier, hex(cell_value), false FROM current_cells
)
SELECT host_id, row_key, family, qualifier, arg_max(value_hex, is_new::INT) AS value_hex,
       CASE WHEN count(*) = 2 THEN 'replaced' WHEN bool_or(is_new) THEN 'inserted' ELSE 'kept' END AS origin
FROM written GROUP BY 1, 2, 3, 4
