-- uses: cells
SELECT * FROM cells WHERE period_code IN ('2012', '2022', '202406')
