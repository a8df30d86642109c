SELECT * FROM db_lines
