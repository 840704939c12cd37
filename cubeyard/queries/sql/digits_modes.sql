-- uses: roundings
SELECT table_id, geo_level, geo_code, period_code, variable_code, cat1, cat2, cat3,
       at_default AS value_default, at_max AS value_max, at_digits[3] AS value_fixed,
       if(variable_code = '1', at_digits[1], at_default) AS value_override
FROM roundings
