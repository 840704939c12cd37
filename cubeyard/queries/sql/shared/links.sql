-- The direct links from units to their containers.
SELECT geo_level, geo_code, parent.geo_level AS outer_level, parent.geo_code AS outer_code
FROM (SELECT geo_level, geo_code, unnest(parents) AS parent FROM geo_units)
WHERE parent.geo_level IS NOT NULL AND parent.geo_code IS NOT NULL
