SELECT src_partition, src_offset, <<{column}>> FROM topic_outcomes WHERE outcome <> 'noise'
