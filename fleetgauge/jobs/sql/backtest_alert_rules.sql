WITH rules AS (
  SELECT * FROM alert_rules
  WHERE metric IN (<<'{column}'>>) AND direction IN ('above', 'below') AND threshold IS NOT NULL AND min_samples > 0
), judged AS (
  SELECT rule_id, min_samples, host_id, ts, second, if(direction = 'above', value > threshold, value < threshold) AS breach
  FROM series_values v JOIN rules r ON v.metric = r.metric AND coalesce(r.host_role = v.host_role, r.host_role IS NULL)
), marked AS (
  SELECT *, if(lag(breach) OVER w AND second - lag(second) OVER w <= 5, 0, 1) AS opens
  FROM judged WINDOW w AS (PARTITION BY rule_id, host_id ORDER BY ts)
), firings AS (
  SELECT rule_id, host_id, ts
  FROM (SELECT *, sum(opens) OVER (PARTITION BY rule_id, host_id ORDER BY ts) AS episode FROM marked WHERE breach)
  QUALIFY row_number() OVER (PARTITION BY rule_id, host_id, episode ORDER BY ts) = min_samples
), matches AS (
  SELECT rule_id, host_id, ts, incident_id, (epoch_us(ts) - epoch_us(started_ts)) / 1e6 AS delay
  FROM firings JOIN incidents USING (host_id) WHERE abs(delay) <= 60
), caught AS (
  SELECT rule_id, min(delay) AS delay FROM matches GROUP BY rule_id, incident_id
)
SELECT rule_id,
       (SELECT count(*) FROM firings f WHERE f.rule_id = r.rule_id) AS n_firings,
       (SELECT count(*) FROM firings f ANTI JOIN matches USING (rule_id, host_id, ts) WHERE f.rule_id = r.rule_id) n_false,
       (SELECT count(*) FROM incidents i LEFT JOIN hosts h USING (host_id)
        WHERE i.host_id IS NOT NULL AND coalesce(r.host_role = h.host_role, r.host_role IS NULL)) AS n_incidents,
       (SELECT count(*) FROM caught c WHERE c.rule_id = r.rule_id) AS n_caught,
       (SELECT avg(delay) FROM caught c WHERE c.rule_id = r.rule_id) AS mean_delay_seconds
FROM rules r
