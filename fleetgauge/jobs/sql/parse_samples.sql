SELECT src_partition, src_offset, host_id, arrival_ts, batch_id, <<{column}>>, ts FROM topic_samples
