-- uses: lies_within
SELECT outer_code AS state_code, strftime(observed_on, '%Y%m') AS period_code, count(*) AS n_records,
       sum(amount) AS total_amount, max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM survey_records)
JOIN lies_within ON geo_level = 'n6' AND geo_code = city_code AND outer_level = 'n3'
WHERE observed_on IS NOT NULL GROUP BY ALL
