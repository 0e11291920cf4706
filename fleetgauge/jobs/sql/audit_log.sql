SELECT host_id, capture_id, line_no, captured_ts, strlen(line)::INT AS n_bytes, left(hex(encode(line)), 32) preview_hex
FROM collector_lines
