SELECT coalesce(host_id::VARCHAR, 'none') || strftime(key_time, '|%Y-%m-%d %H:%M:%S') AS new_key, family, qualifier,
       row_key AS old_key, written_ts, hex(cell_value) AS value_hex
FROM (SELECT *, try_strptime(row_key, '%Y-%m-%d %H:%M:%S') AS key_time FROM stored_cells)
WHERE year(key_time) > 0 AND regexp_full_match(row_key, '\d{4}-\d\d?-\d\d \d\d:\d\d:\d\d')
QUALIFY row_number() OVER (PARTITION BY new_key, family, qualifier ORDER BY written_ts DESC, put_id DESC) = 1
