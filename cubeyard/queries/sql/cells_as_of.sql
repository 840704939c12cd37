-- uses: stated
SELECT * EXCLUDE (reply_id, row_no, fetched_at), reply_id, fetched_at
FROM stated WHERE fetched_at <= '2025-03-01'
QUALIFY row_number() OVER (
    PARTITION BY table_id, geo_level, geo_code, period_code, variable_code, cat1, cat2, cat3
    ORDER BY fetched_at DESC, reply_id DESC, row_no DESC) = 1
