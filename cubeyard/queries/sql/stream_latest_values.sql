-- uses: stated
SELECT table_id, geo_level, geo_code, variable_code, cat1, cat2, cat3, period_code, cell_value, fetched_at, reply_id
FROM stated
QUALIFY row_number() OVER (PARTITION BY table_id, geo_level, geo_code, variable_code, cat1, cat2, cat3
                           ORDER BY period_code DESC, fetched_at DESC, reply_id DESC, row_no DESC) = 1
