SELECT host_id, coalesce(n, 0) AS n_samples, busy[(n * 50 + 99) // 100] AS p50_busy,
       busy[(n * 95 + 99) // 100] AS p95_busy, busy[(n * 99 + 99) // 100] AS p99_busy,
       used[(n * 95 + 99) // 100] AS p95_mem_used_kib, p95_busy::DOUBLE * cpu_cores / 100 AS p95_cores_used
FROM hosts LEFT JOIN (
  SELECT host_id, count(*) AS n, list_sort(list(busy)) AS busy,
         list_sort(list(mem_total_kib - mem_free - mem_buffer - mem_cache)) AS used
  FROM series GROUP BY host_id
) USING (host_id)
