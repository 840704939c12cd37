-- uses: folded_titles, classified_cells
SELECT table_id, geo_level, geo_code, variable_code, title, variable_name, max(period_code) AS period_code,
       count(*) AS n_periods, arg_max(cell_value, period_code)::DOUBLE AS cell_value
FROM classified_cells JOIN folded_titles USING (table_id) JOIN cube_variables USING (table_id, variable_code)
WHERE contains(folded, 'indice') AND contains(folded, 'precos') AND geo_level IN ('n1', 'n3')
  AND cell_value IS NOT NULL AND in_default AND at_total = [true, true, true]
GROUP BY ALL
