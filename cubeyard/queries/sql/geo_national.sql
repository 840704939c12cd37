-- uses: cells
SELECT * FROM cells WHERE geo_level = 'n1' AND geo_code = '1'
