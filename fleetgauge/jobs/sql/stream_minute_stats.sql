SELECT host_id, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start, count(*) AS n_samples, avg(busy) mean_busy,
       max(busy) AS peak_busy, max(cpu_iowait) AS max_iowait, min(mem_free) AS min_mem_free,
       sum(blocks_in::BIGINT + blocks_out)::BIGINT AS sum_blocks
FROM topic_samples GROUP BY 1, 2
