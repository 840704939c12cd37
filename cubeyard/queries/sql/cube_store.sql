SELECT table_id, period_code, count(*) AS n_cells, count(*) - count(cell_value) AS n_null,
       count(DISTINCT (geo_level, geo_code)) AS n_units, sum(cell_value) AS value_checksum,
       max(updated_at) AS last_updated
FROM cube_cells GROUP BY ALL
