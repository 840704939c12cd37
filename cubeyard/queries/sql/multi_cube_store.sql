-- uses: cells
WITH lines AS (
    SELECT geo_level, if(geo_level = 'n2', n_regionkey, n_nationkey)::VARCHAR AS geo_code,
           lpad(year(l_shipdate)::VARCHAR, 4, '0') AS period_code,
           [coalesce(nullif(c, '0'), 'unknown')
            FOR c IN [l_returnflag, l_linestatus, o_orderstatus, o_orderpriority, c_mktsegment]] AS own,
           own[1] AS c1, own[2] AS c2, own[3] AS c3, own[4] AS c4, own[5] AS c5,
           if(isfinite(l_quantity), l_quantity, NULL) AS quantity
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey, unnest(['n2', 'n3']) l(geo_level)
    WHERE l_shipdate IS NOT NULL AND geo_code IS NOT NULL
), totals AS (
    SELECT geo_level, geo_code, period_code, [c1, c2, c3, c4, c5] AS cats,
           [count(*), sum(quantity)]::DOUBLE[] AS measures
    FROM lines GROUP BY geo_level, geo_code, period_code, CUBE (c1, c2, c3, c4, c5)
), stored AS (
    SELECT table_id, geo_level, geo_code, period_code, variable_code, [cat1, cat2, cat3] AS cats, cell_value,
           table_id IN (SELECT table_id FROM cube_catalog)
           AND (table_id, period_code) IN (SELECT (table_id, period_code) FROM cube_periods)
           AND (table_id, variable_code) IN (SELECT (table_id, variable_code) FROM cube_variables) AS is_listed
    FROM cells WHERE table_id NOT IN (1, 2)
    UNION ALL
    SELECT 1, 'n1', '1', lpad(year(o_orderdate)::VARCHAR, 4, '0') AS period_code, '1', [], count(*), true
    FROM orders WHERE o_orderdate IS NOT NULL GROUP BY period_code
    UNION ALL
    SELECT 2, geo_level, geo_code, period_code, unnest(['1', '2']), [coalesce(c, '0') FOR c IN cats],
           unnest(measures), true
    FROM totals
)
SELECT * EXCLUDE (cats, cell_value, is_listed),
       coalesce(list_aggr([k || '=' || cat FOR cat, k IN cats], 'string_agg', '/'), '') AS categories,
       cell_value, is_listed
FROM stored
