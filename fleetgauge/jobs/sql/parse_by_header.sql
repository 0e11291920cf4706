WITH headers AS (
  SELECT capture_id, line_no, tokens[1:-2] AS names FROM captured WHERE tokens[1:2] = ['r', 'b']
), laid_out AS (
  SELECT c.capture_id, c.line_no, host_id, tokens, coalesce(names, [<<'{header}'>>]) AS layout, len(layout) AS k,
         list_transform(tokens[1:k], lambda t: if(regexp_full_match(t, '[+-]?\d+'), try_cast(t AS INT), NULL)) numbers,
         tokens[k + 1] || ' ' || tokens[k + 2] AS stamp
  FROM captured c ASOF LEFT JOIN headers h ON c.capture_id = h.capture_id AND c.line_no > h.line_no
)
SELECT capture_id, line_no, host_id, timezone('UTC', try_strptime(stamp, '%Y-%m-%d %H:%M:%S')) AS ts,
       <<numbers[list_position(layout, '{header}')] AS {column}>>, numbers[list_position(layout, 'gu')] AS cpu_guest
FROM laid_out
WHERE list_count(numbers) = k AND ts IS NOT NULL AND stamp NOT LIKE '0000%'
  AND regexp_full_match(stamp, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
