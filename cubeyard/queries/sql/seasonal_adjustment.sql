-- uses: additive_cells
WITH taken AS (
    SELECT *, (table_id, geo_level, geo_code, variable_code, [cat1, cat2, cat3])::VARCHAR AS series,
           try_cast(period_code[5:] AS INTEGER) AS of_year, try_cast(period_code[:4] AS INTEGER) * 12 + of_year AS t
    FROM additive_cells WHERE cell_value > 0 AND period_code SIMILAR TO '[0-9]{4}(0[1-9]|1[0-2])'
), ratios AS (
    SELECT c.series, c.of_year, 12 * c.x / sum(if(abs(n.t - c.t) = 6, n.x / 2, n.x)) AS ratio
    FROM taken c JOIN taken n ON n.series = c.series AND abs(n.t - c.t) <= 6
    GROUP BY c.series, c.of_year, c.t, c.x HAVING count(*) = 13
), factors AS (
    SELECT series, of_year, avg(ratio) / avg(avg(ratio)) OVER (PARTITION BY series) AS seasonal_factor
    FROM ratios GROUP BY series, of_year QUALIFY count(*) OVER (PARTITION BY series) = 12
)
SELECT table_id, geo_level, geo_code, period_code, variable_code, cat1, cat2, cat3,
       seasonal_factor, x / seasonal_factor AS adjusted_value
FROM taken JOIN factors USING (series, of_year)
