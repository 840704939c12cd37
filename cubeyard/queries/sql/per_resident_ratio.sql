-- uses: additive_cells
WITH counts AS (
    SELECT geo_level, geo_code, period_code AS residents_year, cell_value::DOUBLE AS residents
    FROM cube_cells
    WHERE table_id = 102 AND variable_code = '3' AND coalesce(cat1, cat2, cat3) IS NULL
      AND period_code SIMILAR TO '[0-9]{4}' AND cell_value IS NOT NULL
)
SELECT c.* EXCLUDE (cell_value, x), residents, residents_year, 1000 * x / nullif(residents, 0) AS per_1000
FROM additive_cells c
ASOF LEFT JOIN counts r ON r.geo_level = c.geo_level AND r.geo_code = c.geo_code AND c.period_code[:4] >= residents_year
WHERE table_id != 102 AND period_code SIMILAR TO '[0-9]{4}(0[1-9]|1[0-2])?'
