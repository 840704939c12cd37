-- uses: paths, ranked_periods
-- The listed or stored periods that each valid path selects.
SELECT request_id, period_code, from_first IS NOT NULL AS is_listed
FROM (SELECT DISTINCT table_id, period_code FROM cube_cells)
FULL JOIN ranked_periods USING (table_id, period_code)
JOIN paths USING (table_id)
WHERE status = 'ok' AND CASE
    WHEN p = 'all' THEN true
    WHEN p LIKE 'last %' THEN from_last <= try_cast(split_part(p, ' ', 2) AS INTEGER)
    WHEN p LIKE 'first %' THEN from_first <= try_cast(split_part(p, ' ', 2) AS INTEGER)
    ELSE len([item FOR item IN string_split(p, ',')
              IF len(period_code) = len(split_part(item, '-', 1))
              AND period_code BETWEEN split_part(item, '-', 1) AND split_part(item, '-', -1)]) > 0 END
