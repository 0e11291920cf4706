WITH marked AS (
  SELECT *, if(epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (PARTITION BY host_id ORDER BY arrival_ts)
               <= 30000000, 0, 1) AS opens
  FROM topic_outcomes WHERE host_id IS NOT NULL
)
SELECT host_id, min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts, count(*) AS n_messages,
       count(*) FILTER (outcome = 'valid') AS n_samples
FROM (SELECT *, sum(opens) OVER (PARTITION BY host_id ORDER BY arrival_ts) AS session FROM marked)
GROUP BY host_id, session
