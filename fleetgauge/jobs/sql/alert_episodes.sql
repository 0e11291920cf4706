WITH judged AS (
  SELECT rule_id, direction, min_samples, host_id, ts, second, value,
         if(direction = 'above', value > threshold, value < threshold) AS breach
  FROM series_values v JOIN alert_rules r ON v.metric = r.metric AND coalesce(r.host_role = v.host_role, r.host_role IS NULL)
  WHERE direction IN ('above', 'below') AND threshold IS NOT NULL
), marked AS (
  SELECT *, if(lag(breach) OVER w AND second - lag(second) OVER w <= 5, 0, 1) AS opens
  FROM judged WINDOW w AS (PARTITION BY rule_id, host_id ORDER BY ts)
)
SELECT rule_id, host_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_samples,
       if(direction = 'above', max(value), min(value)) AS worst_value
FROM (SELECT *, sum(opens) OVER (PARTITION BY rule_id, host_id ORDER BY ts) AS episode FROM marked WHERE breach)
GROUP BY rule_id, direction, min_samples, host_id, episode HAVING count(*) >= min_samples
