-- uses: additive_cells
WITH details AS (
    SELECT *, classifications[k].total_code AS total_code
    FROM (SELECT c.*, classifications, unnest([1, 2, 3]) AS k FROM additive_cells c JOIN cube_catalog USING (table_id))
    WHERE [cat1, cat2, cat3][k] != total_code
)
SELECT d.table_id, d.geo_level, d.geo_code, d.period_code, d.variable_code, d.cat1, d.cat2, d.cat3,
       k AS classific_no, d.x AS cell_value, t.x AS total_value, d.x / nullif(t.x, 0) AS share
FROM details d
LEFT JOIN additive_cells t
       ON t.table_id = d.table_id AND t.geo_level = d.geo_level AND t.geo_code = d.geo_code
      AND t.period_code = d.period_code AND t.variable_code = d.variable_code
      AND t.cat1 IS NOT DISTINCT FROM if(k = 1, total_code, d.cat1)
      AND t.cat2 IS NOT DISTINCT FROM if(k = 2, total_code, d.cat2)
      AND t.cat3 IS NOT DISTINCT FROM if(k = 3, total_code, d.cat3)
