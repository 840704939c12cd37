-- uses: replies
SELECT table_id, count(earlier) AS n_cells_before, count(cell) AS n_cells,
       count(listed) AS n_catalog_rows, count(period_code) AS n_periods,
       count(variable_code) AS n_variables, count(category_code) AS n_categories,
       count(title) AS n_indexed_titles
FROM (SELECT table_id, 1 AS earlier FROM cube_cells
      UNION ALL BY NAME
      FROM (SELECT table_id, 1 AS cell FROM cube_cells
            UNION ALL BY NAME SELECT table_id, 1 AS listed, title FROM cube_catalog
            UNION ALL BY NAME SELECT table_id, period_code FROM cube_periods
            UNION ALL BY NAME SELECT table_id, variable_code FROM cube_variables
            UNION ALL BY NAME SELECT table_id, category_code FROM cube_categories)
      ANTI JOIN (SELECT table_id FROM replies GROUP BY table_id
                 HAVING last(status ORDER BY fetched_at, reply_id) = 'unknown_table')
      USING (table_id))
GROUP BY table_id
