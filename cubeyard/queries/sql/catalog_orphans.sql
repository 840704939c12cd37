WITH catalogued AS (SELECT c.*, classifications FROM cube_cells c JOIN cube_catalog USING (table_id)),
positions AS (
    SELECT table_id, k, [cat1, cat2, cat3][k] AS category_code, classifications[k] IS NOT NULL AS has_axis,
           classifications[k].classific_code AS classific_code
    FROM (SELECT *, unnest([1, 2, 3]) AS k FROM catalogued)
), problems AS (
    SELECT table_id, 'table' AS problem, table_id::VARCHAR AS code FROM cube_cells ANTI JOIN cube_catalog USING (table_id)
    UNION ALL
    SELECT table_id, 'period', period_code FROM catalogued ANTI JOIN cube_periods USING (table_id, period_code)
    UNION ALL
    SELECT table_id, 'variable', variable_code FROM catalogued ANTI JOIN cube_variables USING (table_id, variable_code)
    UNION ALL
    SELECT table_id, 'unit', geo_level || '/' || geo_code FROM catalogued ANTI JOIN geo_units USING (geo_level, geo_code)
    UNION ALL
    SELECT table_id, 'cat' || k, category_code
    FROM positions ANTI JOIN cube_categories USING (table_id, classific_code, category_code)
    WHERE category_code IS NOT NULL OR has_axis
)
SELECT *, count(*) AS n_cells FROM problems GROUP BY ALL
