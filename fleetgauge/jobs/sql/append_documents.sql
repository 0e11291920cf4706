SELECT doc_id AS old_doc_id, NULL::INT AS src_partition, NULL::BIGINT AS src_offset, doc_id, host_id, doc
FROM indexed_docs
UNION ALL
SELECT NULL, src_partition, src_offset, sha256(concat_ws('/', topic, src_partition, src_offset)), host_id, doc
FROM topic_samples
