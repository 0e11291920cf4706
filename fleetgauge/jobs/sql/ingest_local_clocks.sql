SELECT src_partition, src_offset, host_id, if(is_repeated AND is_too_soon, earlier, later) AS ts
FROM (
  SELECT *, timezone('UTC', ts) AS wall, timezone('Europe/Berlin', wall) AS later, later - INTERVAL 1 HOUR AS earlier,
         timezone('Europe/Berlin', earlier) = wall AS is_repeated, arrival_ts + INTERVAL 5 MINUTE < later AS is_too_soon
  FROM topic_samples
)
WHERE year(timezone('UTC', later)) BETWEEN 1 AND 9999
