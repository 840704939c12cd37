WITH axes AS (
    SELECT table_id, list({code: axis.classific_code, name: axis.classific_name,
                           categories: coalesce(members, [])} ORDER BY k) AS classifications
    FROM (SELECT *, axis.classific_code
          FROM (SELECT table_id, unnest(classifications) AS axis, generate_subscripts(classifications, 1) AS k
                FROM cube_catalog))
    LEFT JOIN (SELECT table_id, classific_code,
                      list({code: category_code, name: category_name} ORDER BY category_code) AS members
               FROM cube_categories GROUP BY ALL) USING (table_id, classific_code)
    WHERE axis IS NOT NULL GROUP BY table_id
)
SELECT table_id, concat('Tabela ', table_id, ': ', title) AS table_text,
       (SELECT string_agg(period_code, ', ' ORDER BY period_code)
        FROM cube_periods p WHERE p.table_id = t.table_id) AS period_text,
       coalesce((SELECT list({code: variable_code, name: variable_name} ORDER BY variable_code)
                 FROM cube_variables v WHERE v.table_id = t.table_id), []) AS variables,
       axes.classifications,
       coalesce((SELECT list(level_name ORDER BY level_rank)
                 FROM geo_levels WHERE list_contains(level_codes, geo_level)), []) AS levels
FROM cube_catalog t LEFT JOIN axes USING (table_id)
