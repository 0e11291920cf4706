SELECT * FROM table_rows
