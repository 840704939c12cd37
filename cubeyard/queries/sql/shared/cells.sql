-- Every cell's address and its stored value as a double, converted by way of text to be exact.
SELECT * EXCLUDE (cell_value, updated_at), cell_value::VARCHAR::DOUBLE AS cell_value
FROM cube_cells
