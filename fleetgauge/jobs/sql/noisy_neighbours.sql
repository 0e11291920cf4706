WITH minutes AS (
  SELECT host_id, minute_start, hypervisor_id, avg(cpu_steal) AS mean_steal, avg(busy) AS mean_busy
  FROM series GROUP BY 1, 2, 3
)
SELECT v.host_id, v.minute_start, v.mean_steal, v.hypervisor_id, count(n.host_id) AS n_neighbours,
       first(n.host_id ORDER BY n.mean_busy DESC, n.host_id) AS suspect_host_id, max(n.mean_busy) AS suspect_busy
FROM minutes v
LEFT JOIN minutes n ON v.hypervisor_id = n.hypervisor_id AND v.minute_start = n.minute_start AND v.host_id <> n.host_id
WHERE v.mean_steal >= 5 GROUP BY 1, 2, 3, 4
