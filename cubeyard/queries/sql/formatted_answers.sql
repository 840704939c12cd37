-- uses: answers, named_cells
WITH flagged AS (
    SELECT a.*, level_name, geo_name, period_name, variable_name, cat1_name, cat2_name, cat3_name,
           format_code IN ('a', 'c') AS has_codes, format_code != 'c' AS has_names,
           [coalesce(list_contains(named, classifications[k].classific_code), false) FOR k IN [1, 2, 3]] AS shows
    FROM answers a
    JOIN paths USING (request_id)
    JOIN named_cells n
      ON (n.table_id, n.geo_level, n.geo_code, n.period_code, n.variable_code, n.cat1, n.cat2, n.cat3)
         IS NOT DISTINCT FROM
         (a.table_id, a.geo_level, a.geo_code, a.period_code, a.variable_code, a.cat1, a.cat2, a.cat3)
)
SELECT request_id, format_code, if(with_header, 'Valor', 'V') AS value_column, table_id,
       if(format_code != 'n', geo_level, NULL) AS geo_level, if(format_code != 'n', geo_code, NULL) AS geo_code,
       if(has_codes, period_code, NULL) AS period_code, if(has_codes, variable_code, NULL) AS variable_code,
       if(has_codes AND shows[1], cat1, NULL) AS cat1, if(has_codes AND shows[2], cat2, NULL) AS cat2,
       if(has_codes AND shows[3], cat3, NULL) AS cat3,
       if(has_names, level_name, NULL) AS level_name, if(has_names, geo_name, NULL) AS geo_name,
       if(has_names, period_name, NULL) AS period_name, if(has_names, variable_name, NULL) AS variable_name,
       if(has_names AND shows[1], cat1_name, NULL) AS cat1_name, if(has_names AND shows[2], cat2_name, NULL) AS cat2_name,
       if(has_names AND shows[3], cat3_name, NULL) AS cat3_name, cell_value
FROM flagged
