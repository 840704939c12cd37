-- uses: records
SELECT table_id, coalesce(array_to_string(list_sort(list_distinct(json_keys(record))), ','), '') AS layout,
       count(*) AS n_records, count(DISTINCT reply_id) AS n_replies,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM records GROUP BY ALL
