-- uses: path_pairs
-- Each path's single-valued selectors and its status.
WITH read AS (
    SELECT request_id, is_saved,
           bool_and(is_paired AND coalesce(CASE
               WHEN key = 't' THEN value SIMILAR TO '[0-9]{1,18}'
               WHEN key SIMILAR TO 'n[0-9]+' THEN value SIMILAR TO 'all|(in n[0-9]+ )?[0-9]+(,[0-9]+)*'
               WHEN key SIMILAR TO 'c[0-9]+' THEN value SIMILAR TO 'all|[0-9]+(,[0-9]+)*'
               WHEN key = 'v' THEN value SIMILAR TO 'allxp|[0-9]+(,[0-9]+)*'
               WHEN key = 'p' THEN value SIMILAR TO 'all|last|(last|first) [0-9]{1,9}' AND value NOT SIMILAR TO '.* 0+'
                   OR (value || ',') SIMILAR TO '((\d{4}|\d{6}|\d{4}-\d{4}|\d{6}-\d{6}),)+'
               WHEN key = 'f' THEN value IN ('a', 'u', 'n', 'c')
               WHEN key = 'h' THEN value IN ('y', 'n')
               WHEN key = 'd' THEN value SIMILAR TO 's|m|[0-9]|v[0-9]+ [0-9]' END, false))
           AND bool_or(key = 't')
           AND count(key) FILTER (key[1] != 'n') = count(DISTINCT key) FILTER (key[1] != 'n') AS is_formed,
           if(is_formed, try_cast(max(value) FILTER (key = 't') AS BIGINT), NULL) AS table_id,
           coalesce(max(value) FILTER (key = 'p' AND value != 'last'), 'last 1') AS p,
           coalesce(max(value) FILTER (key = 'v'), 'allxp') AS v,
           coalesce(max(value) FILTER (key = 'f'), 'a') AS f,
           coalesce(max(value) FILTER (key = 'h'), 'y') AS h,
           coalesce(max(value) FILTER (key = 'd'), 's') AS d,
           coalesce(list(key ORDER BY key) FILTER (key[1] = 'c'), []) AS named,
           list(value ORDER BY key) FILTER (key[1] = 'c') AS named_values,
           bool_or(key[1] = 'n' AND (l.geo_level IS NULL OR value LIKE 'in %' AND o.geo_level IS NULL)) AS bad_level,
           bool_or(o.level_rank > l.level_rank) AS too_fine
    FROM path_pairs
    LEFT JOIN geo_levels l ON l.geo_level = key
    LEFT JOIN geo_levels o ON o.geo_level = split_part(value, ' ', 2)
    GROUP BY request_id, is_saved
)
SELECT read.*, classifications,
       CASE WHEN is_formed IS NOT TRUE THEN 'bad_syntax'
            WHEN t.table_id IS NULL THEN 'unknown_table'
            WHEN bad_level THEN 'unknown_level'
            WHEN too_fine THEN 'filter_too_fine'
            WHEN v != 'allxp' AND NOT list_has_all(coalesce(known, []), string_split(v, ','))
                THEN 'unknown_variable'
            WHEN NOT list_has_all(coalesce([c.classific_code FOR c IN classifications], []), named)
                THEN 'unknown_classification'
            WHEN len([c FOR c IN classifications IF c IS NOT NULL AND c.total_code IS NULL
                      AND list_contains(named, c.classific_code) IS NOT TRUE]) > 0 THEN 'no_total'
            ELSE 'ok' END AS status
FROM read
LEFT JOIN cube_catalog t ON t.table_id = read.table_id
LEFT JOIN (SELECT table_id, list(variable_code) AS known FROM cube_variables GROUP BY table_id) k
       ON k.table_id = read.table_id
