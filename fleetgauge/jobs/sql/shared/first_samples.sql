SELECT * FROM topic_samples QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY src_partition, src_offset) = 1
