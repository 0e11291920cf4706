SELECT * EXCLUDE (indexed_ts) FROM documents_read
