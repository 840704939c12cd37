-- uses: roundings
SELECT table_id, geo_level, geo_code, period_code, variable_code, cat1, cat2, cat3, at_default AS cell_value
FROM roundings
