-- uses: cells
SELECT * FROM cells
WHERE period_code = '202212'
   OR len(period_code) = 6 AND period_code BETWEEN '202401' AND '202406'
   OR len(period_code) = 4 AND period_code BETWEEN '2018' AND '2021'
