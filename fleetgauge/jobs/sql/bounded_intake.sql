SELECT host_id, n // 1000 + 1 AS transaction_no, (n % 1000 // 60 + 1)::INT AS publish_no, count(*)::INT AS n_lines,
       sum(strlen(line))::BIGINT AS n_bytes, arg_min(capture_id, n) first_capture_id, arg_min(line_no, n) first_line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY captured_ts, capture_id, line_no) - 1 AS n
  FROM (SELECT DISTINCT * FROM collector_lines)
)
GROUP BY 1, 2, 3
