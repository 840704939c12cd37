-- uses: path_pairs, lies_within
-- The units that each path selects; a null code stands for a whole level.
WITH selectors AS (
    SELECT request_id, key, split_part(value, ' ', 2) AS inside,
           unnest(string_split(split_part(value, ' ', -1), ',')) AS code
    FROM path_pairs WHERE key[1] = 'n'
)
SELECT request_id, key AS geo_level, nullif(code, 'all') AS geo_code FROM selectors WHERE inside IN ('', key)
UNION
SELECT request_id, geo_level, geo_code
FROM selectors JOIN lies_within ON geo_level = key AND outer_level = inside AND outer_code = code
UNION
SELECT request_id, 'n1', '1' FROM path_pairs ANTI JOIN selectors USING (request_id)
