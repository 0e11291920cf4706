SELECT row_key, unnest([<<'{qualifier}'>>]) AS qualifier, 'gnl' AS family,
       unnest([<<printf('%08X', {column}::BIGINT & 4294967295)>>]) AS value_hex, batch_id
FROM (SELECT * FROM first_samples QUALIFY batch_id = max(batch_id) OVER (PARTITION BY row_key))
