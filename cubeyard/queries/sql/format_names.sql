-- uses: named_cells
SELECT table_id, level_name, geo_name, period_name, variable_name,
       cat1_name, cat2_name, cat3_name, unrounded AS cell_value
FROM named_cells
