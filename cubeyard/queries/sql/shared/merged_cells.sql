-- uses: stated
-- The stored cells after the accepted statements are merged into them.
WITH offers AS (
    SELECT *, true AS is_stored FROM cube_cells
    UNION ALL BY NAME
    SELECT stated.* RENAME (fetched_at AS updated_at), false AS is_stored
    FROM stated JOIN cube_catalog USING (table_id)
    WHERE [cat IS NOT NULL FOR cat IN [cat1, cat2, cat3]] = [k <= coalesce(len(classifications), 0) FOR k IN [1, 2, 3]]
)
SELECT * EXCLUDE (is_stored, reply_id, row_no),
       CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER address THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM offers
WINDOW address AS (PARTITION BY table_id, geo_level, geo_code, period_code, variable_code, cat1, cat2, cat3)
QUALIFY row_number() OVER (address ORDER BY updated_at DESC, is_stored DESC, reply_id DESC, row_no DESC) = 1
