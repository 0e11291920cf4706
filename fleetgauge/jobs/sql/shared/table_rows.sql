SELECT host_id, row_key,
       if(strftime(try_strptime(row_key, '%Y-%m-%d %H:%M:%S'), '%Y-%-m-%d %H:%M:%S') = row_key
          AND regexp_matches(row_key, '^\d{4}-') AND row_key NOT LIKE '0000%',
          timezone('UTC', try_strptime(row_key, '%Y-%m-%d %H:%M:%S')), NULL) AS ts,
       <<max(value) FILTER (qualifier = '{qualifier}') AS {column}>>, count(value)::INT AS n_metrics
FROM (
  SELECT *, CASE WHEN octet_length(cell_value) = 4 THEN cell_value::BIT::INT END AS value
  FROM current_cells WHERE family = 'gnl' AND qualifier IN (<<'{qualifier}'>>)
)
GROUP BY host_id, row_key
