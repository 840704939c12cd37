-- Every cell with its variable, and its value at 0 to 9 decimals as list items 1 to 10.
SELECT c.* EXCLUDE (cell_value, updated_at),
       v.* EXCLUDE (table_id, variable_code),
       cell_value::VARCHAR::DOUBLE AS unrounded,
       [round(cell_value, 0), round(cell_value, 1), round(cell_value, 2), round(cell_value, 3),
        round(cell_value, 4), round(cell_value, 5), round(cell_value, 6), round(cell_value, 7),
        round(cell_value, 8), cell_value]::DOUBLE[] AS at_digits,
       if(default_digits BETWEEN 0 AND 9, at_digits[default_digits + 1], unrounded) AS at_default,
       if(max_digits BETWEEN 0 AND 9, at_digits[max_digits + 1], unrounded) AS at_max
FROM cube_cells c LEFT JOIN cube_variables v USING (table_id, variable_code)
