WITH measured AS (
  SELECT DISTINCT sample_id, host_id, ts, mem_total_kib, least(<<{column}>>)::BIGINT AS lowest,
         greatest(cpu_user, cpu_system, cpu_idle, cpu_iowait, cpu_steal) AS highest_cpu,
         cpu_user::BIGINT + cpu_system + cpu_idle + cpu_iowait + cpu_steal AS cpu_sum,
         mem_free::BIGINT + mem_buffer + mem_cache AS available
  FROM machine_samples LEFT JOIN hosts USING (host_id)
)
SELECT sample_id, 'negative' AS check_name, host_id, ts, lowest AS observed FROM measured WHERE lowest < 0
UNION ALL SELECT sample_id, 'cpu_over_100', host_id, ts, highest_cpu FROM measured WHERE highest_cpu > 100
UNION ALL SELECT sample_id, 'cpu_sum', host_id, ts, cpu_sum FROM measured WHERE cpu_sum NOT BETWEEN 98 AND 102
UNION ALL SELECT sample_id, 'memory_over_total', host_id, ts, available FROM measured WHERE available > mem_total_kib
