-- uses: named_cells, lies_within, ranked_periods
SELECT geo_level, level_name, geo_code, geo_name, period_name, variable_name,
       cat1_name AS c1_name, at_default AS cell_value
FROM named_cells JOIN lies_within USING (geo_level, geo_code) JOIN ranked_periods USING (table_id, period_code)
WHERE table_id = 101 AND variable_code = '2' AND cat1 = '0' AND from_last <= 12
  AND geo_level = 'n6' AND outer_level = 'n3' AND outer_code = '3'
