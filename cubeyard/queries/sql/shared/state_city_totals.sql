-- uses: classified_cells, lies_within
-- The city cells with all categories at total, once per state that the city lies within.
SELECT c.*, w.outer_code AS state_code
FROM classified_cells c JOIN lies_within w USING (geo_level, geo_code)
WHERE geo_level = 'n6' AND outer_level = 'n3' AND at_total = [true, true, true]
