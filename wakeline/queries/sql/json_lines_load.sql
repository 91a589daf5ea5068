SELECT * FROM window_rows
