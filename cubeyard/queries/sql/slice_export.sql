-- uses: named_cells
SELECT geo_code, period_code, cat1 AS c1, cat2 AS c2, cat3 AS c3, geo_level, level_name, geo_name,
       period_name, variable_code, variable_name,
       cat1_name AS c1_name, cat2_name AS c2_name, cat3_name AS c3_name, at_digits[1] AS cell_value
FROM named_cells WHERE table_id = 103 AND variable_code = '3' AND geo_level = 'n6'
