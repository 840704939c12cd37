WITH lines AS (
    SELECT n_nationkey, n_regionkey, lpad(year(l_shipdate)::VARCHAR, 4, '0') AS period_code, l_returnflag,
           [coalesce(nullif(c, '0'), 'unknown') FOR c IN [l_linestatus, o_orderstatus, c_mktsegment]] AS cats,
           if(isfinite(l_quantity), l_quantity, NULL) AS quantity
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    WHERE l_shipdate IS NOT NULL
    QUALIFY dense_rank() OVER (ORDER BY period_code DESC) <= 2
)
SELECT geo_level, if(geo_level = 'n2', n_regionkey, n_nationkey)::VARCHAR AS geo_code, period_code,
       variable_code, l_returnflag AS c1, c2, c3, c5,
       if(variable_code = '1', count(*), sum(quantity))::DOUBLE AS cell_value
FROM lines, unnest(['n2', 'n3']) l(geo_level), unnest(['1', '2']) v(variable_code),
     unnest([cats[1], '0']) a(c2), unnest([cats[2], '0']) b(c3), unnest([cats[3], '0']) c(c5)
WHERE l_returnflag = 'R' AND c5 IN ('BUILDING', '0')
  AND if(geo_level = 'n2', n_regionkey IS NOT NULL, n_regionkey = 3)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
