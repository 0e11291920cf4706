SELECT batch_id, src_partition, src_offset, host_id, row_key, ts, <<{column}>> FROM first_samples
