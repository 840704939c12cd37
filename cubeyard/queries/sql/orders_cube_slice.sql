WITH counted AS (
    SELECT *, strftime(o_orderdate, '%Y%m') AS period_code
    FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    WHERE o_orderdate IS NOT NULL
    QUALIFY dense_rank() OVER (ORDER BY period_code DESC) <= 12
)
SELECT n_nationkey::VARCHAR AS geo_code, period_code, n_name AS geo_name,
       sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(21, 2)))::DOUBLE AS cell_value
FROM counted WHERE n_regionkey = 3 AND o_orderstatus = 'F' GROUP BY ALL
