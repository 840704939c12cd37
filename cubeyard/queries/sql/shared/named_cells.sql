-- uses: roundings
-- Every cell with the names of all its codes.
SELECT c.*, l.level_name, u.geo_name, p.period_name,
       k1.category_name AS cat1_name, k2.category_name AS cat2_name, k3.category_name AS cat3_name
FROM roundings c
LEFT JOIN geo_levels l USING (geo_level)
LEFT JOIN geo_units u USING (geo_level, geo_code)
LEFT JOIN cube_periods p USING (table_id, period_code)
LEFT JOIN cube_catalog t USING (table_id)
LEFT JOIN cube_categories k1 ON k1.table_id = c.table_id AND k1.category_code = c.cat1
                            AND k1.classific_code = t.classifications[1].classific_code
LEFT JOIN cube_categories k2 ON k2.table_id = c.table_id AND k2.category_code = c.cat2
                            AND k2.classific_code = t.classifications[2].classific_code
LEFT JOIN cube_categories k3 ON k3.table_id = c.table_id AND k3.category_code = c.cat3
                            AND k3.classific_code = t.classifications[3].classific_code
