SELECT src_partition, src_offset, arrival_ts, host_id, key_text, line,
       encode(key_text) IS DISTINCT FROM msg_key OR encode(line) IS DISTINCT FROM msg_value AS had_bad_bytes
FROM topic_lines
