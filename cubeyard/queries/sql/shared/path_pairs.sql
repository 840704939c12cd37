-- uses: call_paths
-- The key/value pairs of the saved paths and of the paths made from calls.
SELECT request_id, is_saved, pieces[1] = '' AND len(pieces) % 2 = 1 AS is_paired,
       pieces[i] AS key, pieces[i + 1] AS value
FROM (SELECT *, unnest(range(2, greatest(len(pieces), 3), 2)) AS i
      FROM (SELECT request_id, is_saved, string_split(replace(api_path, '%20', ' '), '/') AS pieces
            FROM (SELECT request_id, api_path, true AS is_saved FROM slice_requests WHERE api_path IS NOT NULL
                  UNION ALL SELECT *, false FROM call_paths)))
