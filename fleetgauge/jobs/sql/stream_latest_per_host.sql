SELECT host_id, ts, <<{column}>>, max(arrival_ts) OVER host AS last_arrival_ts, count(*) OVER host AS n_samples
FROM topic_samples WHERE host_id IS NOT NULL WINDOW host AS (PARTITION BY host_id)
QUALIFY row_number() OVER (host ORDER BY ts DESC, arrival_ts DESC, src_partition DESC, src_offset DESC) = 1
