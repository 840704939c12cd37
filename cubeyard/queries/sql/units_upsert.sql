-- uses: records
WITH namings AS (
    SELECT 'n' || (record ->> 'NC') AS geo_level, record ->> 'D1C' AS geo_code, record ->> 'D1N' AS new_name
    FROM records WHERE geo_level || geo_code || new_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY geo_level, geo_code ORDER BY fetched_at DESC, reply_id DESC, row_no DESC) = 1
)
SELECT geo_level, geo_code, coalesce(new_name, u.geo_name) AS geo_name, u.geo_name AS old_name,
       CASE WHEN u.geo_code IS NULL THEN 'inserted'
            WHEN coalesce(new_name, u.geo_name) IS DISTINCT FROM u.geo_name THEN 'renamed'
            ELSE 'kept' END AS merge_action
FROM geo_units u FULL JOIN namings USING (geo_level, geo_code)
