WITH fields AS (
  SELECT f.key AS field_name, doc_id, indexed_ts,
         CASE WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN if(regexp_full_match(f.value::VARCHAR, '-?\d+'), 'integer', 'decimal')
              WHEN f.type = 'VARCHAR' THEN 'string' ELSE lower(f.type) END AS value_kind
  FROM document_objects, json_each(object) f
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY field_name ORDER BY value_kind = 'null', indexed_ts, doc_id) AS place
  FROM fields
)
SELECT field_name, value_kind, count(*) AS n_documents, min(indexed_ts) AS first_indexed_ts,
       min(place) = 1 AND value_kind <> 'null' AS is_mapped
FROM ranked GROUP BY 1, 2
