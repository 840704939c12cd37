-- uses: additive_cells
WITH totals AS (
    SELECT *, classifications[k].classific_code AS classific_code, classifications[k].total_code AS total_code
    FROM (SELECT c.*, classifications, unnest([1, 2, 3]) AS k FROM additive_cells c JOIN cube_catalog USING (table_id))
    WHERE [cat1, cat2, cat3][k] = total_code
)
SELECT t.table_id, t.geo_level, t.geo_code, t.period_code, t.variable_code, t.cat1, t.cat2, t.cat3,
       k AS classific_no, t.cell_value AS total_value, sum(d.cell_value) AS detail_sum, count(*) AS n_details
FROM totals t
JOIN cube_categories USING (table_id, classific_code)
LEFT JOIN additive_cells d
       ON d.table_id = t.table_id AND d.geo_level = t.geo_level AND d.geo_code = t.geo_code
      AND d.period_code = t.period_code AND d.variable_code = t.variable_code
      AND d.cat1 IS NOT DISTINCT FROM if(k = 1, category_code, t.cat1)
      AND d.cat2 IS NOT DISTINCT FROM if(k = 2, category_code, t.cat2)
      AND d.cat3 IS NOT DISTINCT FROM if(k = 3, category_code, t.cat3)
WHERE category_code != total_code
GROUP BY ALL HAVING count(d.cell_value) = count(*) AND detail_sum != total_value
