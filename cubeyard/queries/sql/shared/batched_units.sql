-- Each cube's units, numbered into batches of at most 20,000 values.
WITH sizes AS (
    SELECT table_id,
           count(DISTINCT period_code) * count(DISTINCT variable_code) * count(DISTINCT [cat1, cat2, cat3]) AS size
    FROM cube_cells GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY table_id, geo_level ORDER BY geo_code) - 1)
          // greatest(1, 20000 // size) + 1 AS batch_no
FROM (SELECT DISTINCT table_id, geo_level, geo_code FROM cube_cells) JOIN sizes USING (table_id)
