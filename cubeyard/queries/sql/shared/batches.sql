-- uses: batched_units
-- The batches with their units and sizes.
SELECT table_id, geo_level, batch_no, string_agg(geo_code, ',' ORDER BY geo_code) AS unit_codes,
       count(*) AS n_units, count(*) * max(size) AS n_values, n_values > 20000 AS over_limit
FROM batched_units GROUP BY table_id, geo_level, batch_no
