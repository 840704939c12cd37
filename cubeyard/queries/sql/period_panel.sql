-- uses: cells
SELECT * EXCLUDE (months), months['01'] AS m01, months['02'] AS m02, months['03'] AS m03, months['04'] AS m04,
       months['05'] AS m05, months['06'] AS m06, months['07'] AS m07, months['08'] AS m08,
       months['09'] AS m09, months['10'] AS m10, months['11'] AS m11, months['12'] AS m12
FROM (SELECT * EXCLUDE (period_code, cell_value), period_code[:4] AS panel_year, count(*) AS n_stored,
             map_from_entries(list((period_code[5:], cell_value))) AS months
      FROM cells WHERE period_code SIMILAR TO '[0-9]{4}(0[1-9]|1[0-2])' GROUP BY ALL)
