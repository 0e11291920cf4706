SELECT zone_name, to_timestamp(minute * 60) AS window_start, to_timestamp(minute * 60 + 300) AS window_end,
       count(*) AS n_samples, avg(busy) AS mean_busy, count(*) FILTER (cpu_idle < 10) AS n_saturated
FROM (SELECT *, floor(epoch(ts) / 60) - unnest(range(5)) AS minute FROM topic_samples LEFT JOIN hosts USING (host_id))
GROUP BY zone_name, minute
