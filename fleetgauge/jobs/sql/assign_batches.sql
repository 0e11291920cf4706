SELECT src_partition, src_offset, arrival_ts, batch_id FROM topic_lines
