-- uses: links
WITH RECURSIVE chains AS (
    SELECT geo_level, geo_code, geo_level AS outer_level, geo_code AS outer_code,
           [[geo_level, geo_code]] AS visited
    FROM geo_units
    UNION
    SELECT c.geo_level, c.geo_code, l.outer_level, l.outer_code, visited || [[l.outer_level, l.outer_code]]
    FROM chains c JOIN links l ON l.geo_level = c.outer_level AND l.geo_code = c.outer_code
    WHERE NOT list_contains(visited, [l.outer_level, l.outer_code])
)
SELECT geo_level, geo_code, outer_level, outer_code, min(len(visited)) - 1 AS n_links
FROM chains WHERE len(visited) > 1 GROUP BY ALL
