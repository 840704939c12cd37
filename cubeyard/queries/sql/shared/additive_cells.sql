-- The cells of variables that may be summed.
SELECT c.* EXCLUDE (updated_at), cell_value::VARCHAR::DOUBLE AS x
FROM cube_cells c JOIN cube_variables v USING (table_id, variable_code)
WHERE v.additive
