SELECT batch_id, to_timestamp(batch_id * 2) AS batch_start, count(*) AS n_messages,
       count(*) FILTER (outcome = 'noise') AS n_noise,
       count(*) FILTER (outcome NOT IN ('noise', 'valid')) AS n_malformed,
       count(*) FILTER (outcome = 'valid') AS n_samples, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes
FROM topic_outcomes GROUP BY batch_id
