WITH indexed AS (
  SELECT *, count(*) OVER same_second AS n
  FROM documents_read WHERE ts IS NOT NULL WINDOW same_second AS (PARTITION BY host_id, ts)
  QUALIFY row_number() OVER (same_second ORDER BY indexed_ts DESC, doc_id DESC) = 1
), compared AS (
  SELECT coalesce(t.host_id, i.host_id) AS host_id, coalesce(t.ts, i.ts) AS ts, t.ts IS NOT NULL AS in_table, n,
         if(t.ts = i.ts, list_sum([<<(t.{column} IS DISTINCT FROM i.{column})::INT>>]), NULL)::INT AS n_differing
  FROM (SELECT * FROM table_rows WHERE ts IS NOT NULL) t
  FULL JOIN indexed i ON t.host_id IS NOT DISTINCT FROM i.host_id AND t.ts = i.ts
)
SELECT host_id, ts,
       CASE WHEN n IS NULL THEN 'table_only' WHEN NOT in_table THEN 'index_only'
            WHEN n_differing = 0 THEN 'equal' ELSE 'different' END AS status,
       coalesce(n, 0) AS n_documents, n_differing
FROM compared
