-- uses: calls
-- The saved path of each valid call.
WITH entries AS (
    SELECT request_id, unnest(names) AS name, generate_subscripts(names, 1) AS i, geo_filter
    FROM (SELECT *, if(is_national, ['Brazil'], geo) AS names FROM calls)
), territories AS (
    SELECT request_id, string_agg('/' || l.geo_level || '/' || CASE
               WHEN name = 'Brazil' THEN '1'
               WHEN codes IS NULL THEN 'all'
               WHEN f.geo_level IS NULL OR f.geo_level = l.geo_level THEN codes
               ELSE 'in%20' || f.geo_level || '%20' || codes END, '' ORDER BY i) AS pairs
    FROM (SELECT *, list_aggr(geo_filter[i].codes, 'string_agg') AS codes FROM entries) e
    JOIN geo_levels l ON l.level_name = name
    LEFT JOIN geo_levels f ON f.level_name = e.geo_filter[i].level_name
    GROUP BY request_id
)
SELECT request_id, concat(
    '/t/', table_id, pairs,
    '/p/', period_mode || '%20',
    coalesce(list_aggr(period_items, 'string_agg'), if(period_mode IS NULL, 'last', '')),
    '/v/', coalesce(list_aggr(variable_codes, 'string_agg'), 'allxp'),
    array_to_string(if(coalesce(list_aggr(classific, 'string_agg'), 'all') = 'all',
        ['/' || c.classific_code || '/all' FOR c IN classifications],
        ['/' || c || '/' || coalesce(list_aggr(category[i], 'string_agg'), 'all') FOR c, i IN classific]), ''),
    '/f/', CASE out_format WHEN 1 THEN 'c' WHEN 2 THEN 'n' WHEN 3 THEN 'u' ELSE 'a' END,
    '/h/', if(with_header IS FALSE, 'n', 'y'),
    '/d/', CASE WHEN digits = 'max' THEN 'm' WHEN regexp_full_match(digits, '[0-9]') THEN digits ELSE 's' END
) AS api_path
FROM calls JOIN territories USING (request_id) LEFT JOIN cube_catalog USING (table_id)
WHERE status = 'ok'
