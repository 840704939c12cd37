"""Tests that joins and orderings return the same rows with or without splitting skewed keys."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cubeyard.operators.presentation import with_names
from cubeyard.plans.joins import lookup_join
from cubeyard.plans.ordering import with_range_blocks, with_position, with_previous
from cubeyard.plans.sizing import fits_broadcast, is_auto_broadcastable
from cubeyard.plans.staging import get_shared_dir, run_concurrently, stage_to_disk
from cubeyard.sources.schemas import create_literal_df
from tests.support import (
    data_dir,
    make_timestamp,
    get_physical_plan,
    collect_sorted,
    make_store,
    make_geo_unit,
)


@pytest.fixture(scope="module")
def facts(spark):
    return spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, string(id % 50)) AS cat1"
    )


@pytest.fixture(scope="module")
def names(spark):
    return create_literal_df(
        spark, [(None, "hot"), ("1", "one"), ("1", "uno")], "cat1 string, name string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_respects_broadcast_threshold_and_returns_same_rows(
    facts, names, configure, how
):
    broadcast_df = lookup_join(facts, names, ["cat1"], how)
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    expected = collect_sorted(broadcast_df)
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    shuffled_df = lookup_join(facts, names, ["cat1"], how)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert collect_sorted(shuffled_df) == expected


def test_large_lookup_join_spreads_hot_key_across_partitions(facts, names, as_if_large):
    joined_df = lookup_join(facts, names, ["cat1"]).withColumn(
        "task", F.spark_partition_id()
    )
    row_counts = [
        count
        for _, count in collect_sorted(
            joined_df.filter("name = 'hot'").groupBy("task").count()
        )
    ]
    assert sum(row_counts) == 1000
    assert max(row_counts) < 400


@pytest.mark.parametrize("too_many", ["cube_periods", "geo_units"])
def test_with_names_handles_skewed_key_without_aqe(spark, configure, too_many):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    sizes = {"cube_periods": 1, "geo_units": 1, too_many: 2000}
    store = make_store(
        spark,
        cube_periods=[(1, str(n), f"Period {n}") for n in range(sizes["cube_periods"])],
        geo_units=[
            make_geo_unit(f"n6/{n}", name=f"City {n}")
            for n in range(sizes["geo_units"])
        ],
    )
    code_exprs = ["string(IF(id % 10 = 0, id % 3000, 0))", "string(id)"]
    period_expr, city_expr = (
        code_exprs if too_many == "cube_periods" else reversed(code_exprs)
    )
    cells_df = spark.range(200_000).selectExpr(
        *("1L AS table_id", "'n6' AS geo_level", "'1' AS variable_code"),
        *(f"{period_expr} AS period_code", f"{city_expr} AS geo_code"),
    )
    is_valid = f"""period_name <=> IF(period_code < {sizes["cube_periods"]},
                                      'Period ' || period_code, NULL)
               AND geo_name <=> IF(geo_code < {sizes["geo_units"]}, 'City ' || geo_code, NULL)"""
    named_df = with_names(cells_df, store, [])
    assert "SortMergeJoin" in get_physical_plan(named_df)
    partition_counts_df = named_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr(is_valid))
    )
    row_counts = [n_valid for _, n_valid in partition_counts_df.collect()]
    assert sum(row_counts) == 200_000 and max(row_counts) < 1.6 * 200_000 / 8


def test_broadcast_check_counts_compressed_and_exploded_rows(spark, facts):
    arrays_df = stage_to_disk(
        spark.range(40_000).selectExpr("sequence(1, 500) AS codes"), "lists"
    )
    exploded_df = arrays_df.selectExpr("explode(codes) AS id")
    repeated_df = stage_to_disk(
        spark.range(2_000_000).selectExpr("1L AS id"), "repeats"
    )
    for dimension_df in (exploded_df, repeated_df):
        assert is_auto_broadcastable(dimension_df) and not fits_broadcast(dimension_df)
        assert "Broadcast" not in get_physical_plan(
            lookup_join(facts, dimension_df, ["id"])
        )
    assert fits_broadcast(exploded_df.distinct())


def test_dimension_comparable_in_size_to_fact_table_is_not_replicated(
    spark, as_if_large
):
    orders_df, customers_df = (
        spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
        for name in ("orders", "customer")
    )
    dimension_df = customers_df.withColumnRenamed("c_custkey", "o_custkey")
    assert "Generate" not in get_physical_plan(
        lookup_join(orders_df, dimension_df, ["o_custkey"])
    )


def test_with_position_numbers_rows_consecutively_across_partitions(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", f"g{n % 40}"]), rng.random()) for n in range(900)
    ]
    expected = []
    for group in {group for group, _ in rows}:
        values = sorted(
            (value for row_group, value in rows if row_group == group), reverse=True
        )
        expected += [
            (group, value, n, len(values)) for n, value in enumerate(values, 1)
        ]
    ranked_df = with_position(
        create_literal_df(spark, rows, "g string, x double"), ["g"], [F.desc("x")]
    )
    assert collect_sorted(ranked_df, "g", "x", "position", "group_size") == sorted(
        expected
    )


def test_with_previous_spans_blocks_with_tied_timestamps(spark, as_if_large):
    rng = random.Random(3)
    rows = sorted(
        (n % 3, make_timestamp(n % 3 * rng.randrange(900)), n) for n in range(200)
    )
    expected = [
        (n, previous[2] if previous[0] == group else None)
        for previous, (group, _, n) in zip([(None,), *rows], rows, strict=False)
    ]
    df = create_literal_df(spark, rows, "g int, at timestamp_ntz, n int")
    blocks_df = with_range_blocks(df, ["g"], ["at", "n"])
    assert (
        max(size for _, size in collect_sorted(blocks_df.groupBy("block").count())) < 40
    )
    lagged_df = with_previous(blocks_df, ["g"], ["at", "n"], ["n"])
    assert collect_sorted(lagged_df, "n", "previous.n") == sorted(expected)


def test_stage_to_disk_writes_to_session_checkpoint_dir(spark):
    files = stage_to_disk(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
