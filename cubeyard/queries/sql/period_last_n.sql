-- uses: cells, ranked_periods
SELECT cells.* EXCLUDE (cell_value), from_last AS period_rank, cell_value
FROM cells JOIN ranked_periods USING (table_id, period_code) WHERE from_last <= 3
