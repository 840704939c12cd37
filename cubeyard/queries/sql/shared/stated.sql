-- uses: records
-- The records that state the value of a cell.
SELECT reply_id, row_no, table_id, 'n' || (record ->> 'NC') AS geo_level,
       record ->> 'D1C' AS geo_code, record ->> 'D2C' AS period_code,
       record ->> 'D3C' AS variable_code,
       record ->> 'D4C' AS cat1, record ->> 'D5C' AS cat2, record ->> 'D6C' AS cat3,
       try_cast(number_text AS DECIMAL(28, 9)) AS cell_value, fetched_at
FROM records
WHERE geo_level || geo_code || period_code || variable_code IS NOT NULL
