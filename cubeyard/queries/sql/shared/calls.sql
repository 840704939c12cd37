-- The calls given as arguments, with the first rule that each breaks.
WITH given AS (
    SELECT *, coalesce(geo, []) IN ([], ['Brazil']) AS is_national,
           coalesce(classific, []) IN ([], ['all']) AS is_unclassified
    FROM slice_requests WHERE api_path IS NULL
), entries AS (
    SELECT request_id, unnest(geo) AS name, geo_filter[generate_subscripts(geo, 1)].level_name AS filter_name
    FROM given
), faults AS (
    SELECT request_id, bool_or(l.geo_level IS NULL) AS bad_level,
           bool_or(name != 'Brazil' AND filter_name != '' AND f.geo_level IS NULL) AS bad_filter,
           bool_or(name != 'Brazil' AND f.level_rank > l.level_rank) AS too_fine
    FROM entries
    LEFT JOIN geo_levels l ON l.level_name = name
    LEFT JOIN geo_levels f ON f.level_name = filter_name
    GROUP BY request_id
)
SELECT given.*,
       CASE WHEN table_id IS NULL THEN 'no_table'
            WHEN bad_level THEN 'unknown_level'
            WHEN NOT is_national AND len(geo_filter) > len(geo) THEN 'too_many_filters'
            WHEN bad_filter THEN 'unknown_filter_level'
            WHEN too_fine THEN 'filter_too_fine'
            WHEN NOT is_unclassified AND len(category) > len(classific) THEN 'too_many_categories'
            WHEN period_mode NOT IN ('first', 'last') THEN 'bad_period'
            WHEN period_mode IS NOT NULL AND coalesce(len(period_items), 0) != 1 THEN 'bad_period'
            ELSE 'ok' END AS status
FROM given LEFT JOIN faults USING (request_id)
