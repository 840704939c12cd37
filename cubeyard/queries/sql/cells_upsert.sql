-- uses: merged_cells
SELECT * FROM merged_cells
