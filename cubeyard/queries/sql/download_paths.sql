-- uses: batched_units
WITH judged AS (
    SELECT table_id, geo_level, geo_code, variable_code, batch_no,
           [a.classific_code FOR a IN classifications IF a.classific_code SIMILAR TO 'c[0-9]+'] AS named,
           CASE WHEN table_id::VARCHAR NOT SIMILAR TO '[0-9]{1,18}' OR geo_code NOT SIMILAR TO '[0-9]+'
                     OR variable_code NOT SIMILAR TO '[0-9]+' THEN 'bad_syntax'
                WHEN t.table_id IS NULL THEN 'unknown_table'
                WHEN level_rank IS NULL THEN 'unknown_level'
                WHEN v.table_id IS NULL THEN 'unknown_variable'
                WHEN [coalesce(if(classifications[k] IS NULL, cat IS NULL,
                                  classifications[k].classific_code SIMILAR TO 'c[0-9]+'
                                  OR cat = classifications[k].total_code), false)
                      FOR cat, k IN [cat1, cat2, cat3]] != [true, true, true] THEN 'wrong_categories'
                ELSE 'ok' END AS status
    FROM cube_cells
    JOIN batched_units USING (table_id, geo_level, geo_code)
    LEFT JOIN cube_catalog t USING (table_id)
    LEFT JOIN cube_variables v USING (table_id, variable_code)
    LEFT JOIN geo_levels USING (geo_level)
)
SELECT table_id, geo_level, batch_no, status,
       if(status = 'ok', concat(
           '/t/', table_id, '/', geo_level, '/', string_agg(DISTINCT geo_code, ',' ORDER BY geo_code),
           '/p/all/v/', string_agg(DISTINCT variable_code, ',' ORDER BY variable_code),
           array_to_string(['/' || c || '/all' FOR c, k IN named IF list_position(named, c) = k], ''),
           '/d/m'), NULL) AS api_path,
       count(*) AS n_cells
FROM judged
GROUP BY table_id, geo_level, batch_no, status, named
