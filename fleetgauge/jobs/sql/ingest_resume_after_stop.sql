SELECT src_partition, src_offset, host_id, if(o.outcome = 'valid', 'stored', o.outcome) AS outcome,
       if(o.outcome = 'valid', row_key, NULL) AS row_key, if(o.outcome = 'valid', 17, 0) AS n_cells
FROM topic_outcomes o WHERE o.outcome <> 'noise'
