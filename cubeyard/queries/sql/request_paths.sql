-- uses: call_paths
SELECT * FROM call_paths
