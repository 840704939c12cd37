-- uses: lies_within
WITH totals AS (
    SELECT outer_level AS geo_level, outer_code AS geo_code, strftime(observed_on, '%Y%m') AS period_code,
           if(first_is_total, '0', coalesce(nullif(r.c1, '0'), 'unknown')) AS c1,
           if(second_is_total, '0', coalesce(nullif(r.c2, '0'), 'unknown')) AS c2,
           [count(*), sum(amount), max(amount)]::DECIMAL(28, 9)[] AS measures
    FROM (SELECT DISTINCT * FROM survey_records) r
    JOIN lies_within w ON w.geo_level = 'n6' AND w.geo_code = city_code,
         (VALUES (true, true), (true, false), (false, true), (false, false)) t(first_is_total, second_is_total)
    WHERE observed_on IS NOT NULL
      AND (outer_level IN ('n1', 'n2', 'n3') OR outer_level = 'n6' AND outer_code = city_code)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (measures), unnest(['1', '2', '3']) AS variable_code, unnest(measures) AS cell_value FROM totals
