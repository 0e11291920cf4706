SELECT DISTINCT sample_id, host_id,
       '{' || concat_ws(',', <<'"{json_field}":' || {column}>>,
         strftime(timezone('UTC', ts), '"timestamp":"%b %-d, %Y %-I:%M:%S %p"')) || '}' AS doc
FROM machine_samples
