SELECT *, cpu_user::BIGINT + cpu_system AS busy, epoch(ts)::BIGINT AS second, timezone('UTC', ts)::DATE AS sample_date,
       to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start
FROM machine_samples QUALIFY row_number() OVER (PARTITION BY host_id, ts ORDER BY sample_id DESC) = 1
