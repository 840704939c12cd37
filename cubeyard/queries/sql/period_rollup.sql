WITH spans AS (
    SELECT *, unnest([period_code[:4],
                      period_code[:4] || 'Q' || (try_cast(period_code[5:] AS INTEGER) + 2) // 3]) AS span_code
    FROM cube_cells LEFT JOIN cube_variables USING (table_id, variable_code)
    WHERE period_code SIMILAR TO '[0-9]{4}(0[1-9]|1[0-2])'
)
SELECT table_id, geo_level, geo_code, variable_code, cat1, cat2, cat3, span_code,
       count(cell_value) AS n_months, count(cell_value) = if('Q' IN span_code, 3, 12) AS is_complete,
       sum(cell_value)::DOUBLE / count(cell_value) AS mean_value,
       if(is_complete AND bool_and(additive), sum(cell_value), NULL) AS total_value
FROM spans
GROUP BY table_id, geo_level, geo_code, variable_code, cat1, cat2, cat3, span_code
