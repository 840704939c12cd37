-- uses: state_city_totals
SELECT table_id, period_code, variable_code, state_code,
       row_number() OVER (PARTITION BY table_id, period_code, variable_code, state_code
                          ORDER BY c.cell_value DESC, geo_code) AS city_rank,
       geo_code AS city_code, geo_name AS city_name, c.cell_value::DOUBLE AS cell_value
FROM state_city_totals c JOIN geo_units USING (geo_level, geo_code)
WHERE c.cell_value IS NOT NULL QUALIFY city_rank <= 3
