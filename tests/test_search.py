"""Tests for title search, relevance ranking and subject suggestions."""

import random

import pytest
from cubeyard.operators.subjects import suggest_subjects
from cubeyard.queries import descriptions
from cubeyard.sources.schemas import create_literal_df
from tests.support import cube, data_dir, make_timestamp, collect_sorted, table

LABELLED_SCHEMA = "table_id bigint, title string, known_subject string"


def make_catalog_df(spark, *titles):
    return table(
        spark, "cube_catalog", [cube(n, title=title) for n, title in enumerate(titles)]
    )


def make_searches_df(spark, *terms):
    return table(
        spark,
        "saved_searches",
        [(n, make_timestamp(), t, None) for n, t in enumerate(terms)],
    )


def test_ranked_search_returns_same_matches_ordered_by_relevance(spark):
    matches_df = descriptions.search_titles(spark, data_dir("sf0.01")).dropna()
    ranked_df = descriptions.search_ranked(spark, data_dir("sf0.01"))
    assert collect_sorted(ranked_df, "query_text", "table_id") == collect_sorted(
        matches_df, "query_text", "table_id"
    )
    hits_by_query = {}
    for query, *hit in collect_sorted(ranked_df, "query_text", "hit_no", "relevance"):
        hits_by_query.setdefault(query, []).append(hit)
    for hits in hits_by_query.values():
        ranks, scores = map(list, zip(*hits, strict=True))
        assert ranks == list(range(1, len(hits) + 1))
        assert scores == sorted(scores, reverse=True)


def test_subject_suggestions_meet_holdout_accuracy_threshold(spark):
    suggestions_df = descriptions.subject_suggestions(spark, data_dir("sf0.1"))
    catalog_df = spark.read.parquet(f"{data_dir('sf0.1')}/cube_catalog.parquet")
    held_out = (
        suggestions_df.filter("data_split = 'test'")
        .join(catalog_df, "table_id")
        .collect()
    )
    assert len(held_out) >= 100
    assert sum(row.subject == row.suggested_subject for row in held_out) >= 0.75 * len(
        held_out
    )


def test_suggestions_use_normalized_title_and_fall_back_to_most_frequent_subject(spark):
    labelled = [
        (1, "Preço do arroz", "Prices"),
        (2, "Área do café", "Farms"),
        (3, "Área", "Farms"),
    ]
    unlabelled = [
        (4, "PRECO do milho", None),
        (5, "preço do milho", None),
        (6, "???", None),
    ]
    suggestions_df = suggest_subjects(
        create_literal_df(spark, labelled + unlabelled, LABELLED_SCHEMA)
    )
    assert collect_sorted(suggestions_df, "table_id", "suggested_subject")[3:] == [
        (4, "Prices"),
        (5, "Prices"),
        (6, "Farms"),
    ]
    untrained_df = suggest_subjects(
        create_literal_df(spark, unlabelled, LABELLED_SCHEMA)
    )
    assert collect_sorted(untrained_df, "suggested_subject") == [(None,)] * 3
