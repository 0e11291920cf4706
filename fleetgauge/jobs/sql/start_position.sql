SELECT src_partition, src_offset, arrival_ts, host_id, line
FROM topic_lines
QUALIFY coalesce(
    src_offset > max(if(arrival_ts < (SELECT min(started_ts) FROM consumer_runs), src_offset, NULL))
                 OVER (PARTITION BY src_partition),
    true)
