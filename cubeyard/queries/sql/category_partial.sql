-- uses: classified_cells
SELECT table_id, geo_level, geo_code, period_code, variable_code,
       cats[list_position(axes, 'c1')] AS c1, cats[list_position(axes, 'c2')] AS c2,
       cats[list_position(axes, 'c3')] AS c3, cell_value::DOUBLE AS cell_value
FROM classified_cells
WHERE list_sort(axes) = ['c1', 'c2', 'c3'] AND c1 = '1' AND c2 IN ('0', '2')
