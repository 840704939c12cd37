-- uses: calls
SELECT request_id, status,
       coalesce(is_national AND len(geo_filter) > 0, false) AS filter_ignored,
       coalesce(is_unclassified AND len(category) > 0, false) AS category_ignored,
       coalesce(out_format NOT IN (1, 2, 3, 4), false) AS bad_format,
       coalesce(digits NOT SIMILAR TO 'default|max|[0-9]', false) AS bad_digits
FROM calls
