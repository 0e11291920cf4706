"""Column expressions for parsing and formatting lines, row keys, cells and documents."""
