SELECT timezone('UTC', ts)::DATE AS sample_date, sum(n)::BIGINT AS n_samples, count(*) AS n_keys,
       sum(n - n_hosts)::BIGINT AS n_lost_same_host, sum(n_hosts - 1)::BIGINT AS n_lost_other_host,
       count(*) FILTER (n_hosts > 1) AS n_shared_keys, max(n_hosts) AS max_hosts_per_key
FROM (SELECT ts, count(DISTINCT sample_id) AS n, count(DISTINCT [host_id]) AS n_hosts FROM machine_samples GROUP BY ts)
GROUP BY 1
