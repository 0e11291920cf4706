SELECT * FROM stored_cells
QUALIFY row_number() OVER (PARTITION BY host_id, row_key, family, qualifier ORDER BY written_ts DESC, put_id DESC) = 1
