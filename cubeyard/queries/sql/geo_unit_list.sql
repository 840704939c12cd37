-- uses: cells
SELECT cells.* EXCLUDE (cell_value), geo_name, cell_value
FROM cells LEFT JOIN geo_units USING (geo_level, geo_code)
WHERE geo_level = 'n6' AND geo_code IN ('0', '1', '3', '7')
