SELECT *, batch_id = max(batch_id) OVER (PARTITION BY host_id, row_key) AS is_current
FROM (
  SELECT host_id, floor(epoch_us(captured_ts) / 2000000)::BIGINT AS batch_id, capture_id, line_no,
         strftime(timezone('UTC', ts), '%Y-%-m-%d %H:%M:%S') AS row_key,
         '{' || concat_ws(',', <<'"{json_field}":' || {column}>>,
           strftime(timezone('UTC', ts), '"timestamp":"%b %-d, %Y %-I:%M:%S %p"')) || '}' AS doc
  FROM captured WHERE outcome = 'valid'
  QUALIFY row_number() OVER (PARTITION BY host_id, batch_id ORDER BY capture_id, line_no) = 1
)
