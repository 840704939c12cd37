SELECT * FROM cube_cells WHERE table_id = 101
