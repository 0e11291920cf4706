SELECT host_id, if(sample_date < '2024-11-01', minute_start, ts) AS period_start,
       if(sample_date < '2024-11-01', 'minute', 'second') AS resolution, count(*) AS n_samples,
       <<avg({column}) AS {column}>>
FROM latest_samples GROUP BY 1, 2, 3
