-- uses: named_cells, lies_within, ranked_periods
SELECT geo_level, geo_code, period_code, variable_code, level_name, geo_name, period_name,
       variable_name, if(variable_code = '4', at_digits[2], at_default) AS cell_value
FROM named_cells JOIN ranked_periods USING (table_id, period_code)
WHERE table_id = 102 AND variable_code IN ('3', '4') AND from_last <= 2
  AND coalesce(cat1, cat2, cat3) IS NULL
  AND (geo_level IN ('n1', 'n3') OR geo_level = 'n6' AND geo_code IN (
      SELECT geo_code FROM lies_within WHERE geo_level = 'n6' AND outer_level = 'n2' AND outer_code = '3'))
