-- uses: named_cells
SELECT table_id, geo_level, level_name, geo_code, geo_name, period_code, period_name, variable_code,
       variable_name, cat1, cat1_name, cat2, cat2_name, cat3, cat3_name, unrounded AS cell_value
FROM named_cells
