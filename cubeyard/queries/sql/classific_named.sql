-- uses: classified_cells
SELECT table_id, geo_level, geo_code, period_code, variable_code,
       cats[list_position(axes, 'c2')] AS c2, cell_value::DOUBLE AS cell_value
FROM classified_cells
WHERE c2 IS NOT NULL AND [at_total[k] FOR k IN [1, 2, 3] IF axes[k] IS DISTINCT FROM 'c2'] = [true, true]
