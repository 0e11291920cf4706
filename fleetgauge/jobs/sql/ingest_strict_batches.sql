WITH bad AS (
  SELECT * FROM topic_outcomes WHERE outcome NOT IN ('valid', 'noise')
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY src_partition, src_offset) = 1
)
SELECT batch_id, 'failed' AS status, src_partition, src_offset, NULL AS row_key, outcome AS reason FROM bad
UNION ALL
SELECT batch_id, 'written', src_partition, src_offset, row_key, NULL FROM first_samples ANTI JOIN bad USING (batch_id)
UNION ALL
SELECT batch_id, 'empty', NULL, NULL, NULL, NULL FROM topic_outcomes GROUP BY 1 HAVING bool_and(outcome = 'noise')
