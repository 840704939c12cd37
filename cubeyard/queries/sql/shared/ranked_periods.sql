-- Each cube's listed periods, counted from both ends.
SELECT table_id, period_code,
       row_number() OVER (PARTITION BY table_id ORDER BY period_code) AS from_first,
       row_number() OVER (PARTITION BY table_id ORDER BY period_code DESC) AS from_last
FROM cube_periods
