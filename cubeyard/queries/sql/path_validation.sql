-- uses: paths
SELECT request_id, status, table_id FROM paths WHERE is_saved
