SELECT host_id, ts,
       '{' || concat_ws(',', <<'"{json_field}":' || {column}>>,
         strftime(timezone('UTC', ts), '"timestamp":"%b %-d, %Y %-I:%M:%S %p"')) || '}' AS doc
FROM table_rows t ANTI JOIN documents_read d ON t.host_id IS NOT DISTINCT FROM d.host_id AND t.ts = d.ts
WHERE ts IS NOT NULL AND n_metrics = 17
