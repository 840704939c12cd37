-- uses: records
SELECT table_id, value_kind, if(value_kind = 'symbol', trim(record ->> 'V', ' '), NULL) AS symbol,
       count(*) AS n_records, min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, try_cast(number_text AS DOUBLE) AS number,
             CASE WHEN (record ->> 'V') IS NULL THEN 'absent' WHEN number_text IS NULL THEN 'symbol'
                  ELSE 'number' END AS value_kind
      FROM records)
GROUP BY ALL
