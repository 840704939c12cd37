-- uses: records
SELECT reply_id, row_no, field_key, coalesce(labels ->> field_key, field_key) AS column_name,
       record ->> field_key AS field_text,
       if(column_name IN ('V', 'Valor')
          AND trim(field_text, ' ') SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?',
          try_cast(field_text AS DOUBLE), NULL) AS field_number
FROM (SELECT *, unnest(json_keys(record)) AS field_key FROM records)
