SELECT topic, src_partition, src_offset, arrival_ts, timestamp_type, host_id,
       hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM topic_messages WHERE topic = 'vmstat'
