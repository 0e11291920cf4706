SELECT src_partition, src_offset, host_id, ts, (epoch(greatest(newest_ts, ts)) - epoch(ts))::BIGINT AS lag_seconds,
       if(lag_seconds > 60, 'late', 'timely') AS route
FROM with_newest_time
