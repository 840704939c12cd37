SELECT * EXCLUDE (cell_value, updated_at), round(cell_value, 2)::DOUBLE AS cell_value FROM cube_cells
