WITH entries AS (
    SELECT request_id, generate_subscripts(names, 1) AS geo_no, unnest(names) AS name, geo_filter
    FROM (SELECT *, if(len(geo) > 0, geo, ['Brazil']) AS names FROM slice_requests WHERE api_path IS NULL)
)
SELECT request_id, geo_no, l.geo_level, l.level_rank, f.geo_level AS filter_level, f.level_rank AS filter_rank,
       CASE sign(f.level_rank - l.level_rank) WHEN 0 THEN 'same' WHEN -1 THEN 'within' WHEN 1 THEN 'too_fine'
            ELSE 'unknown_level' END AS relation
FROM entries e
LEFT JOIN geo_levels l ON l.level_name = name
LEFT JOIN geo_levels f
       ON f.level_name = if(name = 'Brazil', name, coalesce(nullif(e.geo_filter[geo_no].level_name, ''), name))
