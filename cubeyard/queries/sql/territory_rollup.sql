-- uses: additive_cells, lies_within
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY outer_code) AS n_members
    FROM lies_within WHERE geo_level = 'n6' AND outer_level = 'n7'
)
SELECT table_id, outer_code AS metro_code, period_code, variable_code, cat1, cat2, cat3,
       sum(c.cell_value) AS cell_value, count(c.cell_value) AS n_reported, n_members,
       count(c.cell_value) = n_members AS is_complete
FROM additive_cells c JOIN members USING (geo_level, geo_code)
WHERE table_id NOT IN (SELECT table_id FROM cube_cells WHERE geo_level = 'n7')
GROUP BY table_id, outer_code, period_code, variable_code, cat1, cat2, cat3, n_members
