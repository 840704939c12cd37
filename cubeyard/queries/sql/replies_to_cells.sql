-- uses: stated
SELECT * EXCLUDE (reply_id, row_no, fetched_at), reply_id, fetched_at, count(*) OVER address AS n_statements
FROM stated
WINDOW address AS (PARTITION BY table_id, geo_level, geo_code, period_code, variable_code, cat1, cat2, cat3)
QUALIFY row_number() OVER (address ORDER BY fetched_at DESC, reply_id DESC, row_no DESC) = 1
