WITH remaining AS (
  SELECT host_id, ts, cpu_idle,
         CASE WHEN count(*) OVER w < 5 THEN NULL
              WHEN max(cpu_idle) OVER w < 10 THEN 'raise' WHEN min(cpu_idle) OVER w >= 20 THEN 'clear' END AS signal
  FROM with_newest_time WHERE host_id IS NOT NULL AND (newest_ts IS NULL OR ts > newest_ts)
  WINDOW w AS (PARTITION BY host_id ORDER BY ts ROWS 4 PRECEDING)
), changes AS (
  SELECT * FROM remaining WHERE signal IS NOT NULL
  QUALIFY signal <> lag(signal, 1, 'clear') OVER (PARTITION BY host_id ORDER BY ts)
), alerts AS (
  SELECT host_id, ts AS raised_ts, lead(ts) OVER (PARTITION BY host_id ORDER BY ts) AS cleared_ts
  FROM changes QUALIFY signal = 'raise'
)
SELECT host_id, raised_ts, cleared_ts, min(cpu_idle) AS min_idle
FROM alerts JOIN remaining USING (host_id) WHERE ts >= raised_ts AND ts <= coalesce(cleared_ts, 'infinity')
GROUP BY 1, 2, 3
