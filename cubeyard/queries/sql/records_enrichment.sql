WITH counts AS (
    SELECT geo_code, period_code AS residents_year, cell_value::DOUBLE AS residents
    FROM cube_cells
    WHERE table_id = 102 AND variable_code = '3' AND geo_level = 'n6' AND coalesce(cat1, cat2, cat3) IS NULL
      AND period_code SIMILAR TO '[0-9]{4}' AND cell_value IS NOT NULL
), changes AS (
    SELECT period_code, 1 + cell_value::DOUBLE / 100 AS factor
    FROM cube_cells
    WHERE table_id = 101 AND variable_code = '2' AND geo_level = 'n1' AND geo_code = '1' AND cat1 = '0'
      AND coalesce(cat2, cat3) IS NULL AND period_code SIMILAR TO '[0-9]{4}(0[1-9]|1[0-2])' AND period_code <= '202412'
), dated AS (
    SELECT DISTINCT *, strftime(observed_on, '%Y%m') AS observed,
           datediff('month', observed_on, DATE '2024-12-01') AS n_needed
    FROM survey_records
)
SELECT record_id, residents, residents_year,
       amount::DOUBLE * (SELECT if(count(factor) = n_needed, coalesce(product(factor), 1), NULL)
                         FROM changes WHERE period_code > observed) AS real_amount
FROM dated ASOF LEFT JOIN counts ON geo_code = city_code AND observed[:4] >= residents_year
