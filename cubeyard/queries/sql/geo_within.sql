-- uses: cells, lies_within
SELECT * FROM cells
SEMI JOIN (SELECT * FROM lies_within WHERE outer_level = 'n3' AND outer_code IN ('3', '8'))
     USING (geo_level, geo_code)
WHERE geo_level IN ('n6', 'n102')
