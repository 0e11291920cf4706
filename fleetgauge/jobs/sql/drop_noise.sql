SELECT src_partition, src_offset, line FROM topic_outcomes WHERE outcome <> 'noise'
