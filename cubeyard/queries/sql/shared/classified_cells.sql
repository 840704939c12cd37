-- The cells of catalogued cubes, with each position's classification and whether it is at total.
SELECT c.*, [cat1, cat2, cat3] AS cats,
       [classifications[k].classific_code FOR k IN [1, 2, 3]] AS axes,
       [coalesce(if(classifications[k] IS NULL, cats[k] IS NULL,
                    cats[k] = classifications[k].total_code), false) FOR k IN [1, 2, 3]] AS at_total
FROM cube_cells c JOIN cube_catalog USING (table_id)
