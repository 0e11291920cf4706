SELECT batch_id, src_partition, src_offset, sha256(concat_ws('/', topic, src_partition, src_offset)) AS doc_id, doc
FROM first_samples
