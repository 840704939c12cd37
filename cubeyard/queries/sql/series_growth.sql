-- uses: additive_cells
WITH dated AS (
    SELECT *, (table_id, geo_level, geo_code, variable_code, [cat1, cat2, cat3], len(period_code))::VARCHAR AS series,
           try_strptime(rpad(period_code, 8, '01'), '%Y%m%d') AS start
    FROM additive_cells WHERE period_code SIMILAR TO '[0-9]{4}(0[1-9]|1[0-2])?'
)
SELECT c.* EXCLUDE (cell_value, x, series, start), c.x AS cell_value, p.x AS previous_value, y.x AS year_ago_value,
       100 * (c.x - p.x) / nullif(p.x, 0) AS growth_pct, 100 * (c.x - y.x) / nullif(y.x, 0) AS yearly_growth_pct
FROM dated c
LEFT JOIN dated p ON p.series = c.series AND p.start = c.start - to_months(if(len(c.period_code) = 4, 12, 1))
LEFT JOIN dated y ON y.series = c.series AND y.start = c.start - INTERVAL 1 YEAR
