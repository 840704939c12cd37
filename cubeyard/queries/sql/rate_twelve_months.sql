-- uses: cells
SELECT * EXCLUDE (cell_value), count(cell_value) OVER twelve AS n_months,
       if(n_months = 12, 100 * (product(1 + cell_value / 100) OVER twelve - 1), NULL) AS rate_12m
FROM cells WHERE variable_code = '2' AND period_code SIMILAR TO '[0-9]{4}(0[1-9]|1[0-2])'
WINDOW twelve AS (PARTITION BY table_id, geo_level, geo_code, cat1, cat2, cat3
                  ORDER BY try_strptime(period_code, '%Y%m') RANGE INTERVAL 11 MONTH PRECEDING)
