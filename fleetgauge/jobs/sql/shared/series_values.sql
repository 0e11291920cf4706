SELECT host_id, host_role, ts, second, unnest([<<'{column}'>>]) AS metric, unnest([<<{column}>>]) AS value FROM series
