SELECT DISTINCT sample_id, host_id, ts, strftime(timezone('UTC', ts), '%Y-%-m-%d %H:%M:%S') AS row_key,
       coalesce(host_id::VARCHAR, 'none') || strftime(timezone('UTC', ts), '|%Y-%m-%d %H:%M:%S') AS sortable_key
FROM machine_samples
