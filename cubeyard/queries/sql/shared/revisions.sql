-- uses: stated
-- The versions of each stated cell.
WITH fetches AS (
    SELECT *, (table_id, geo_level, geo_code, period_code, variable_code, cat1, cat2, cat3) AS address
    FROM stated
    QUALIFY row_number() OVER (PARTITION BY address, fetched_at ORDER BY reply_id DESC, row_no DESC) = 1
), starts AS (
    SELECT * FROM fetches WINDOW history AS (PARTITION BY address ORDER BY fetched_at)
    QUALIFY row_number() OVER history = 1 OR cell_value IS DISTINCT FROM lag(cell_value) OVER history
)
SELECT table_id, geo_level, geo_code, period_code, variable_code, cat1, cat2, cat3,
       row_number() OVER versions AS version_no, cell_value,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM starts WINDOW versions AS (PARTITION BY address ORDER BY fetched_at)
