SELECT sample_id, unnest([<<'{qualifier}'>>]) AS qualifier, host_id,
       strftime(timezone('UTC', ts), '%Y-%-m-%d %H:%M:%S') AS row_key, 'gnl' AS family,
       unnest([<<printf('%08X', {column}::BIGINT & 4294967295)>>]) AS value_hex
FROM (SELECT DISTINCT * FROM machine_samples)
