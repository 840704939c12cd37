-- uses: cells, lies_within
SELECT * FROM cells WHERE geo_level = 'n2' OR geo_level = 'n6' AND geo_code IN ('1', '7')
UNION
SELECT cells.* FROM cells JOIN lies_within USING (geo_level, geo_code)
WHERE geo_level = 'n3' AND outer_level = 'n2' AND outer_code = '3'
   OR geo_level = 'n6' AND outer_level = 'n7' AND outer_code IN ('1', '2')
