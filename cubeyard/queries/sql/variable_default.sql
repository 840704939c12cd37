-- uses: cells
SELECT cells.* FROM cells JOIN cube_variables USING (table_id, variable_code) WHERE in_default
