SELECT 'topic' AS branch, capture_id, line_no, host_id, 'vmstat' AS topic, line,
       NULL::INT AS n_bytes, NULL::VARCHAR AS preview_hex
FROM collector_lines
UNION ALL
SELECT 'audit', capture_id, line_no, host_id, NULL, NULL, strlen(line)::INT, left(hex(encode(line)), 32)
FROM collector_lines
