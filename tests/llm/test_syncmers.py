"""Tests for closed-syncmer fingerprints against a reference implementation."""

import zlib
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cubeyard.llm import syncmers
from cubeyard.sources.schemas import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    make_docs_df,
    make_random_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


def find_closed_syncmers(data: bytes, k: int, s: int) -> list[int]:
    smer_hashes = [zlib.crc32(data[i : i + s]) for i in range(len(data) - s + 1)]
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(data) - k + 1))
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize(("k", "s"), [(32, 8), (9, 5), (3, 2)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    lengths = range(k - 2, 2 * k)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(6000, 1),
        *(make_random_text(20, n)[:n] for n in lengths),
    ]
    docs_df = add_conflicting_columns(
        make_corpus_df(spark, texts), "ranks", "position", "fingerprint"
    )
    rows_by_id = collect_by_doc_id(syncmers.compute_fingerprints(docs_df, k=k, s=s))
    anchor_by_kmer = {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        expected = find_closed_syncmers(data, k, s)
        assert [pair.position for pair in rows_by_id[doc_id].fingerprint] == (
            expected or [0]
        )
        if expected:
            for position, anchor in rows_by_id[doc_id].fingerprint:
                assert (
                    anchor_by_kmer.setdefault(data[position : position + k], anchor)
                    == anchor
                )
    assert len(set(anchor_by_kmer.values())) == len(anchor_by_kmer)
    positions = [pair.position for pair in rows_by_id[len(EDGE_CASE_TEXTS)].fingerprint]
    assert positions[-1] > 2 * syncmers.BLOCK_SIZE
    assert max(b - a for a, b in pairwise(positions)) <= k - s


def test_short_excerpt_shares_anchors_with_source(spark):
    source = make_random_text(60, 1)
    excerpts = [source[40 : 40 + size] for size in range(32, 56)]
    rows_by_id = collect_by_doc_id(
        syncmers.compute_fingerprints(make_corpus_df(spark, [source, *excerpts]))
    )
    for doc_id, excerpt in enumerate(excerpts, 1):
        expected_anchors = [
            (position - 40, h)
            for position, h in rows_by_id[0].fingerprint
            if 40 <= position <= 8 + len(excerpt)
        ]
        assert expected_anchors or len(rows_by_id[doc_id].fingerprint) == 1
        assert (
            not expected_anchors
            or list(map(tuple, rows_by_id[doc_id].fingerprint)) == expected_anchors
        )
    assert expected_anchors


def test_key_columns_may_share_names_with_internal_columns(spark):
    key_cols = ["block", "bytes", "position", "ranks", "key1"]
    docs_df = add_conflicting_columns(
        make_corpus_df(spark, [make_random_text(50, 1)]), *key_cols
    )
    row = syncmers.compute_fingerprints(docs_df, key_cols).first()
    assert row == (
        *["mine"] * len(key_cols),
        syncmers.compute_fingerprints(docs_df).first().fingerprint,
    )
    with pytest.raises(ValueError, match="position"):
        syncmers.extract_anchors(docs_df, key_cols)


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (make_random_text(800, seed) for seed in (1, 2, 3))
    docs_df = make_corpus_df(
        spark, [first + second, first + second, first + third, third, None, ""]
    )
    pivoted_df = (
        syncmers.compute_fingerprints(docs_df)
        .groupBy()
        .pivot("doc_id")
        .agg(F.first("fingerprint"))
    )
    pairs = ("01", "02", "03", "45")
    identical, partial_overlap, disjoint, empty = pivoted_df.select(
        *(syncmers.jaccard_similarity(F.col(a), F.col(b)) for a, b in pairs)
    ).first()
    assert (identical, disjoint, empty) == (1, 0, 1)
    assert partial_overlap == pytest.approx(1 / 3, abs=0.04)


def test_alignment_locates_shifted_passage(spark):
    passage = make_random_text(100, 1)
    docs_df = make_corpus_df(
        spark,
        [
            make_random_text(50, 2)[:100] + passage,
            make_random_text(90, 3)[:350] + passage + make_random_text(9, 4),
        ],
    )
    pairs_df = create_literal_df(
        spark, [(0, 1), (0, 1), (0, None)], "left_id long, right_id long"
    )
    (match,) = syncmers.align_document_pairs(
        syncmers.extract_anchors(docs_df), pairs_df
    ).collect()
    assert match.shift == 250
    assert 95 <= match.first_position <= 125
    assert match.last_position >= 100 + len(passage) - 56


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = make_random_text(200, 1)
    rows_by_id = collect_by_doc_id(
        syncmers.compute_fingerprints(
            make_docs_df(spark, [(1, text), (1, text), (None, text)])
        )
    )
    assert rows_by_id[1].fingerprint == rows_by_id[None].fingerprint
    assert syncmers.compute_fingerprints(make_docs_df(spark, [])).count() == 0


def test_physical_plan_has_no_python_udfs(spark):
    assert "Python" not in get_physical_plan(
        syncmers.compute_fingerprints(make_corpus_df(spark, ["a"]))
    )
