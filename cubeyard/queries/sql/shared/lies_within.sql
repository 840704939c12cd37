-- uses: links
-- Every listed unit with itself and each unit reachable from it.
SELECT geo_level, geo_code, geo_level AS outer_level, geo_code AS outer_code FROM geo_units
UNION
SELECT w.geo_level, w.geo_code, l.outer_level, l.outer_code
FROM lies_within w JOIN links l ON l.geo_level = w.outer_level AND l.geo_code = w.outer_code
