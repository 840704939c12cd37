SELECT *, max(n_late) OVER (PARTITION BY period_code) > 0 AS period_replaced
FROM (SELECT city_code, strftime(observed_on, '%Y%m') AS period_code, count(*) AS n_records,
             sum(amount) AS total_amount, count(*) FILTER (received_at >= '2025-01-01') AS n_late
      FROM (SELECT DISTINCT * FROM survey_records)
      WHERE observed_on IS NOT NULL AND city_code IS NOT NULL GROUP BY ALL)
