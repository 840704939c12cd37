-- uses: state_city_totals
-- The step between the ith and the next of n ordered values is spanned by i * (n - i) pairs.
WITH steps AS (
    SELECT *, (lead(cell_value) OVER ascending - cell_value)::DOUBLE AS step,
           row_number() OVER ascending AS i, count(*) OVER figure AS n
    FROM state_city_totals JOIN cube_variables USING (table_id, variable_code)
    WHERE additive AND cell_value >= 0
    WINDOW figure AS (PARTITION BY table_id, period_code, variable_code, state_code),
           ascending AS (figure ORDER BY cell_value, geo_code)
)
SELECT table_id, period_code, variable_code, state_code, count(*) AS n_cities,
       sum(cell_value)::DOUBLE AS total_value, sum(step * i * (n - i)) / nullif(n_cities * total_value, 0) AS gini
FROM steps WHERE n >= 2 GROUP BY table_id, period_code, variable_code, state_code
