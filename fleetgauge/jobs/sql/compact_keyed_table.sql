SELECT host_id, row_key, family, qualifier, put_id, written_ts, hex(cell_value) AS value_hex,
       count(DISTINCT put_id) OVER cell AS n_versions, count(DISTINCT cell_value) OVER cell AS n_values
FROM stored_cells WINDOW cell AS (PARTITION BY host_id, row_key, family, qualifier)
QUALIFY row_number() OVER (cell ORDER BY written_ts DESC, put_id DESC) = 1
