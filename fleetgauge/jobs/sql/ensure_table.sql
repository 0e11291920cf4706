SELECT host_id, row_key, family, qualifier, hex(cell_value) AS value_hex FROM current_cells
