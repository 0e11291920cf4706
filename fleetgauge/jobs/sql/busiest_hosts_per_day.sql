SELECT sample_date, row_number() OVER (PARTITION BY sample_date ORDER BY avg(busy) DESC, host_id)::INT AS place,
       host_id, host_name, host_role, count(*) AS n_samples, avg(busy) AS mean_busy, max(busy) AS peak_busy
FROM series GROUP BY sample_date, host_id, host_name, host_role QUALIFY place <= 10
