-- uses: cells
SELECT * FROM cells WHERE geo_level = 'n3'
