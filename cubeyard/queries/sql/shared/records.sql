-- uses: replies
-- The records of good replies, with the text of V if it is a number.
SELECT *, if(regexp_full_match(trim(record ->> 'V', ' '),
                               '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
             trim(record ->> 'V', ' '), NULL) AS number_text
FROM (SELECT reply_id, table_id, fetched_at, if(header_rows = 1, objects[1], NULL) AS labels,
             generate_subscripts(objects, 1) - header_rows AS row_no, unnest(objects) AS record
      FROM replies WHERE status = 'ok')
WHERE row_no > 0
