-- uses: cells
SELECT cells.* EXCLUDE (cell_value), variable_name, cell_value
FROM cells JOIN cube_variables USING (table_id, variable_code)
WHERE variable_code IN ('3', '5', '7')
