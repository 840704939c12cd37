SELECT table_id, geo_level, geo_code, period_code, variable_code, cat1, cat2, cat3,
       coalesce([c.classific_code FOR c IN classifications], []) AS classific_codes,
       cell_value::DOUBLE AS cell_value
FROM cube_cells JOIN cube_catalog USING (table_id)
