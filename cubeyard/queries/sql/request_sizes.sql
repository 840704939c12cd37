-- uses: paths, path_units, path_periods
WITH valid AS (SELECT * FROM paths WHERE is_saved AND status = 'ok'),
units AS (
    SELECT request_id, geo_level, geo_code FROM path_units JOIN geo_units USING (geo_level, geo_code)
    UNION
    SELECT request_id, geo_level, u.geo_code FROM path_units s JOIN geo_units u USING (geo_level)
    WHERE s.geo_code IS NULL
), axes AS (
    SELECT request_id, key, count(category_code) AS n
    FROM valid JOIN path_pairs USING (request_id)
    LEFT JOIN cube_categories k ON k.table_id = valid.table_id AND classific_code = key
                               AND list_has_any(string_split(value, ','), ['all', category_code])
    WHERE key[1] = 'c' GROUP BY ALL
), counts AS (
    SELECT request_id,
           (SELECT count(*) FROM units u WHERE u.request_id = r.request_id) AS n_units,
           (SELECT count(*) FROM path_periods s WHERE s.request_id = r.request_id AND is_listed) AS n_periods,
           (SELECT count(*) FROM cube_variables m WHERE m.table_id = r.table_id
               AND if(v = 'allxp', in_default, list_contains(string_split(v, ','), variable_code))) AS n_variables,
           (SELECT coalesce(product(n), 1)::BIGINT FROM axes a WHERE a.request_id = r.request_id) AS n_combinations
    FROM valid r
)
SELECT *, n_units * n_periods * n_variables * n_combinations AS n_values, n_values > 20000 AS over_limit
FROM counts
