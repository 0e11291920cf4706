WITH timed AS (SELECT *, floor(epoch(ts) / 3600)::BIGINT AS hour FROM documents_read WHERE ts IS NOT NULL)
SELECT to_timestamp(hour * 3600) AS hour_start, count(doc_id) AS n_documents, count(DISTINCT host_id) AS n_hosts,
       avg(cpu_user) AS mean_cpu_user, avg(cpu_system) AS mean_cpu_system, min(mem_free) AS min_mem_free
FROM (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM timed) LEFT JOIN timed USING (hour)
GROUP BY hour
