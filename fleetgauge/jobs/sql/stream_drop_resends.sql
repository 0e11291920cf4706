SELECT src_partition, src_offset, host_id, arrival_ts, ts, <<{column}>> FROM topic_samples
QUALIFY row_number() OVER (PARTITION BY host_id, ts, <<{column}>> ORDER BY arrival_ts, src_partition, src_offset) = 1
