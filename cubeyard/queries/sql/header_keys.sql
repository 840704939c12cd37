-- uses: records
SELECT reply_id, row_no, record ->> 'NC' AS nc, record ->> 'NN' AS nn,
       record ->> 'D1C' AS d1c, record ->> 'D1N' AS d1n, record ->> 'D2C' AS d2c, record ->> 'D2N' AS d2n,
       record ->> 'D3C' AS d3c, record ->> 'D3N' AS d3n, record ->> 'D4C' AS d4c, record ->> 'D4N' AS d4n,
       record ->> 'D5C' AS d5c, record ->> 'D5N' AS d5n, record ->> 'D6C' AS d6c, record ->> 'D6N' AS d6n,
       try_cast(number_text AS DOUBLE) AS v
FROM records
