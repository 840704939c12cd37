-- uses: additive_cells, lies_within
SELECT s.table_id, s.geo_level, s.geo_code, s.period_code, s.variable_code, s.cat1, s.cat2, s.cat3,
       s.cell_value AS stored_value, city_sum, n_cities,
       ['cities_below', 'equal', 'cities_above'][sign(city_sum - s.cell_value) + 2] AS verdict
FROM additive_cells s
JOIN (SELECT table_id, outer_level, outer_code, period_code, variable_code, cat1, cat2, cat3,
             sum(cell_value) AS city_sum, count(*) AS n_cities
      FROM additive_cells JOIN lies_within USING (geo_level, geo_code)
      WHERE geo_level = 'n6' AND cell_value IS NOT NULL GROUP BY ALL) c
  ON c.table_id = s.table_id AND outer_level = s.geo_level AND outer_code = s.geo_code
 AND c.period_code = s.period_code AND c.variable_code = s.variable_code
 AND c.cat1 IS NOT DISTINCT FROM s.cat1 AND c.cat2 IS NOT DISTINCT FROM s.cat2 AND c.cat3 IS NOT DISTINCT FROM s.cat3
WHERE s.geo_level != 'n6' AND s.cell_value IS NOT NULL
