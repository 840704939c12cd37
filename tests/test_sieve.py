"""Tests for splitting and prefiltering rows with a Bloom filter on join keys."""

from cubeyard.plans import joins
from cubeyard.sources.schemas import create_literal_df
from tests.support import get_physical_plan, collect_sorted


def test_split_has_no_false_negatives_few_false_positives_and_no_shuffle(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 256)
    df = spark.range(-25_000, 25_000)
    candidates, unmatched = joins.split_by_bloom_filter(df, df.filter("id % 20 = 0"))
    assert "hashpartitioning" not in get_physical_plan(candidates.union(unmatched))
    candidates, unmatched = (
        [key for (key,) in collect_sorted(split_df)]
        for split_df in (candidates, unmatched)
    )
    assert sorted(candidates + unmatched) == list(range(-25_000, 25_000))
    assert all(key % 20 for key in unmatched)
    assert len(unmatched) > 0.9 * 47_500


def test_split_supports_null_keys_and_narrower_key_types(spark):
    rows = [(1, None), (1, "a"), (1, "a"), (2, "a"), (2, "b")]
    keys_df = create_literal_df(
        spark, [(1, None), (1, "a"), (3, "b")], "table_id int, cat1 string"
    )
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        create_literal_df(spark, rows, "table_id bigint, cat1 string"), keys_df
    )
    assert (collect_sorted(candidates_df), collect_sorted(unmatched_df)) == (
        rows[:3],
        rows[3:],
    )


def test_prefilter_drops_rows_when_keys_cannot_be_broadcast(spark, as_if_large):
    assert collect_sorted(
        joins.prefilter_by_keys(spark.range(1000), spark.range(3))
    ) == [(0,), (1,), (2,)]


def test_empty_key_set_matches_no_rows(spark):
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        spark.range(5), spark.range(0)
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)
