WITH usable AS (
  SELECT host_id, ts, host_role, unnest([<<{n}>>]) AS place, unnest([<<'{column}'>>]) AS metric,
         unnest([<<{column}>>]) AS value
  FROM series WHERE least(<<{column}>>) >= 0
)
SELECT a.host_role, a.metric AS metric_a, b.metric AS metric_b, count(*) AS n_samples,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM usable a JOIN usable b ON a.host_id = b.host_id AND a.ts = b.ts AND a.place < b.place
GROUP BY 1, 2, 3
