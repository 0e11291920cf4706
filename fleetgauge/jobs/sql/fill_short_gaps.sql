WITH pairs AS (
  SELECT *, lead(second) OVER w - second AS distance, <<lead({column}) OVER w AS next_{column}>>
  FROM series WINDOW w AS (PARTITION BY host_id ORDER BY ts)
)
SELECT host_id, ts, false AS is_filled, <<{column}::DOUBLE AS {column}>> FROM series
UNION ALL
SELECT host_id, to_timestamp(second + step), true, <<{column} + (next_{column}::BIGINT - {column}) * step / distance>>
FROM (SELECT *, unnest(range(1, distance)) AS step FROM pairs WHERE distance <= 10)
