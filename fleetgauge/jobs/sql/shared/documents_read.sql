SELECT doc_id, host_id, indexed_ts, <<{column}>>, ts,
       CASE WHEN object IS NULL THEN 'broken'
            WHEN ts IS NOT NULL AND list_count([<<{column}>>]) = 17 THEN 'complete' ELSE 'partial' END AS status
FROM (
  SELECT *,
         <<if(json_type(object, '{json_field}') LIKE '%BIGINT',
              try_cast(json_extract_string(object, '{json_field}') AS INT), NULL) AS {column}>>,
         object ->> 'timestamp' AS spelled,
         try_strptime(spelled, ['%b %d, %Y %I:%M:%S %p', '%b %d, %Y, %I:%M:%S %p', '%Y-%m-%dT%H:%M:%SZ']) AS parsed,
         if(year(parsed) > 0 AND spelled IN (
              strftime(parsed, '%b %-d, %Y %-I:%M:%S %p'), strftime(parsed, '%b %-d, %Y, %-I:%M:%S %p'),
              strftime(parsed, '%Y-%m-%dT%H:%M:%SZ')), timezone('UTC', parsed), NULL) AS ts
  FROM document_objects
)
