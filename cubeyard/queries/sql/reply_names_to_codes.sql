-- uses: records
SELECT reply_id, row_no, table_id,
       if(len(periods) = 1, periods[1], NULL) AS period_code, coalesce(len(periods), 0) AS n_period_matches,
       if(len(variables) = 1, variables[1], NULL) AS variable_code, coalesce(len(variables), 0) AS n_variable_matches
FROM (SELECT *, record ->> 'D2N' AS period_name, record ->> 'D3N' AS variable_name FROM records)
LEFT JOIN (SELECT table_id, period_name, list(period_code) AS periods FROM cube_periods GROUP BY ALL)
     USING (table_id, period_name)
LEFT JOIN (SELECT table_id, variable_name, list(variable_code) AS variables FROM cube_variables GROUP BY ALL)
     USING (table_id, variable_name)
WHERE coalesce(record ->> 'D2C', record ->> 'D3C') IS NULL
