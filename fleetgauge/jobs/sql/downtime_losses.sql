WITH runs AS (
  SELECT started_ts AS up, coalesce(stopped_ts, 'infinity') AS down FROM consumer_runs WHERE up < down
), starts AS (
  SELECT DISTINCT down AS since FROM runs a
  WHERE isfinite(down) AND NOT EXISTS (SELECT * FROM runs b WHERE b.up <= a.down AND a.down < b.down)
  UNION ALL SELECT '-infinity'::TIMESTAMPTZ
), outages AS (
  SELECT since, (SELECT min(up) FROM runs WHERE up > since) AS until FROM starts
)
SELECT if(isfinite(since), since, NULL) AS outage_start, until AS outage_end, count(outcome) AS n_messages,
       count(*) FILTER (outcome = 'valid') AS n_samples, count(DISTINCT host_id) FILTER (outcome = 'valid') AS n_hosts
FROM outages LEFT JOIN topic_outcomes ON since <= arrival_ts AND arrival_ts < coalesce(until, 'infinity')
GROUP BY since, until
