WITH RECURSIVE nodes AS (
  SELECT host_id, minute_start, service_id, hypervisor_id FROM series WHERE cpu_idle < 10
  GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10
), links AS (
  SELECT a.host_id, a.minute_start, b.host_id AS other_host, b.minute_start AS other_minute
  FROM nodes a JOIN nodes b ON abs(epoch(a.minute_start) - epoch(b.minute_start)) <= 60
   AND (a.host_id = b.host_id OR a.service_id = b.service_id OR a.hypervisor_id = b.hypervisor_id)
), reach AS (
  SELECT * FROM links
  UNION
  SELECT r.host_id, r.minute_start, l.other_host, l.other_minute
  FROM reach r JOIN links l ON r.other_host = l.host_id AND r.other_minute = l.minute_start
)
SELECT host_id, minute_start, min(other_minute) AS storm_start,
       first(other_host ORDER BY other_minute, other_host) AS storm_host_id,
       count(*) AS n_nodes, count(DISTINCT other_host) AS n_hosts
FROM reach GROUP BY 1, 2
