SELECT src_partition, src_offset, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token
FROM topic_outcomes WHERE outcome <> 'noise'
