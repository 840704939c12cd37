-- uses: named_cells, ranked_periods
SELECT table_id, geo_level, geo_code, period_code, variable_code, cat1, cat2, cat3, level_name,
       geo_name, period_name, variable_name, cat1_name, cat2_name, cat3_name, at_default AS cell_value
FROM named_cells JOIN ranked_periods USING (table_id, period_code) JOIN cube_catalog USING (table_id)
WHERE geo_level = 'n1' AND geo_code = '1' AND from_last = 1 AND in_default
