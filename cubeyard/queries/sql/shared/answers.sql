-- uses: paths, path_units, path_periods, roundings
-- The cells that each valid path selects.
WITH candidates AS (
    SELECT * FROM paths
    JOIN path_periods USING (request_id)
    JOIN (SELECT request_id, geo_level, bool_or(geo_code IS NULL) AS is_whole, list(geo_code) AS codes
          FROM path_units GROUP BY ALL) USING (request_id)
    JOIN (SELECT *, [*COLUMNS('^cat[0-9]+$')] AS cats FROM roundings) USING (table_id, geo_level, period_code)
)
SELECT request_id, table_id, geo_level, geo_code, period_code, variable_code, COLUMNS('^cat[0-9]+$'),
       CASE WHEN d = 'm' THEN at_max
            WHEN d SIMILAR TO '[0-9]' OR d[:-3] = 'v' || variable_code THEN at_digits[try_cast(d[-1] AS INTEGER) + 1]
            ELSE at_default END AS cell_value,
       f AS format_code, h = 'y' AS with_header, is_saved
FROM candidates
WHERE (is_whole OR list_contains(codes, geo_code))
  AND if(v = 'allxp', in_default, list_contains(string_split(v, ','), variable_code))
  AND false NOT IN [coalesce(CASE
           WHEN classifications[k] IS NULL THEN cat IS NULL
           WHEN list_contains(named, classifications[k].classific_code) THEN list_has_any(
               string_split(named_values[list_position(named, classifications[k].classific_code)], ','),
               ['all', cat])
           ELSE cat = classifications[k].total_code END, false)
       FOR cat, k IN cats]
