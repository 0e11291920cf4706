SELECT host_id, ts, doc_id AS source_doc_id, count(*) OVER same_second AS n_merged,
       '{' || concat_ws(',', <<'"{json_field}":' || {column}>>,
         strftime(timezone('UTC', ts), '"timestamp":"%Y-%m-%dT%H:%M:%SZ"')) || '}' AS doc
FROM documents_read WHERE status = 'complete' WINDOW same_second AS (PARTITION BY host_id, ts)
QUALIFY row_number() OVER (same_second ORDER BY indexed_ts DESC, doc_id DESC) = 1
