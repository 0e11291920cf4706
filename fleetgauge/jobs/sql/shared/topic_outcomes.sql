SELECT m.*, r.* EXCLUDE (line), strftime(timezone('UTC', ts), '%Y-%-m-%d %H:%M:%S') AS row_key,
       '{' || concat_ws(',', <<'"{json_field}":' || {column}>>,
         strftime(timezone('UTC', ts), '"timestamp":"%b %-d, %Y %-I:%M:%S %p"')) || '}' AS doc
FROM topic_lines m JOIN line_readings r ON m.line IS NOT DISTINCT FROM r.line
