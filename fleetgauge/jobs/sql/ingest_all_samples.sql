SELECT host_id, row_key, <<{column}>>, src_partition, src_offset, count(*) OVER same_row AS n_documents
FROM topic_samples WINDOW same_row AS (PARTITION BY host_id, row_key)
QUALIFY row_number() OVER (same_row ORDER BY batch_id DESC, src_partition DESC, src_offset DESC) = 1
