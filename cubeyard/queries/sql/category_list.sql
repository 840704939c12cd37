-- uses: classified_cells
SELECT table_id, geo_level, geo_code, period_code, variable_code,
       cats[list_position(axes, 'c1')] AS c1, cell_value::DOUBLE AS cell_value
FROM classified_cells
WHERE c1 IN ('1', '2') AND [at_total[k] FOR k IN [1, 2, 3] IF axes[k] IS DISTINCT FROM 'c1'] = [true, true]
