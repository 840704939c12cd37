-- uses: ranked_periods
WITH series AS (
    SELECT table_id, geo_level, geo_code, variable_code, cat1, cat2, cat3, list(period_code) AS stored,
           coalesce(list(period_code) FILTER (cell_value IS NOT NULL), []) AS known
    FROM cube_cells GROUP BY ALL
), missing AS (
    SELECT *, from_first - row_number() OVER (
               PARTITION BY table_id, geo_level, geo_code, variable_code, cat1, cat2, cat3 ORDER BY from_first) AS run
    FROM series JOIN ranked_periods USING (table_id) WHERE NOT list_contains(known, period_code)
)
SELECT table_id, geo_level, geo_code, variable_code, cat1, cat2, cat3, min(period_code) AS first_period,
       max(period_code) AS last_period, count(*) AS n_periods,
       count(*) FILTER (list_contains(stored, period_code)) AS n_null
FROM missing GROUP BY table_id, geo_level, geo_code, variable_code, cat1, cat2, cat3, run
