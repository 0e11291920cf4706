WITH sides AS (
  SELECT host_id, ts, arrival_ts, <<{column}>>, false AS is_new FROM latest_samples
  UNION ALL
  SELECT host_id, ts, arrival_ts, <<{column}>>, true FROM topic_samples QUALIFY row_number() OVER (
    PARTITION BY host_id, ts ORDER BY arrival_ts DESC, src_partition DESC, src_offset DESC) = 1
)
SELECT * EXCLUDE (is_new),
       if(count(*) OVER same_second = 2, if(is_new, 'updated', 'stale'), if(is_new, 'inserted', 'untouched'))
         AS merge_action
FROM sides WINDOW same_second AS (PARTITION BY host_id, ts)
QUALIFY row_number() OVER (same_second ORDER BY arrival_ts DESC, is_new) = 1
