SELECT DISTINCT sample_id, <<printf('%08X', {column}::BIGINT & 4294967295) AS {column}>> FROM machine_samples
