SELECT src_partition, src_offset, host_id, line, n_tokens, outcome AS reason,
       if(outcome = 'bad_int', bad_token, NULL) AS bad_token
FROM topic_outcomes WHERE outcome NOT IN ('valid', 'noise')
