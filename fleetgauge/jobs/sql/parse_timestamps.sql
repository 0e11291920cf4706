SELECT src_partition, src_offset, ts FROM topic_outcomes WHERE outcome <> 'noise'
