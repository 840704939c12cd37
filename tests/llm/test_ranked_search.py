"""Tests for BM25 retrieval against brute-force scoring of every document-item pair. All texts are synthetic."""

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cubeyard.llm import queries
from cubeyard.llm.benchmark_items import ROW_OVERHEAD_BYTES, iter_item_blocks
from cubeyard.llm.ranked_search import Bm25Params, retrieve_top_documents
from cubeyard.sources.schemas import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_docs_df,
    make_random_text,
    add_conflicting_columns,
)
from tests.support import data_dir

TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM_PATTERN.findall((text or "").encode().lower().decode())


def make_benchmark_df(spark, rows: list[tuple], id_type: str = "long"):
    return create_literal_df(spark, rows, f"item_id {id_type}, text string")


def reference_ranking(
    docs: list[tuple], items: list[tuple], top_k=10, k1=8, b=90
) -> Counter:
    doc_term_counts = [
        (doc_id, Counter(plain_terms(text)))
        for doc_id, text in docs
        if plain_terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_item, ranking = {}, Counter()
    for item_id, text in items:
        terms_by_item.setdefault(item_id, set()).update(plain_terms(text))

    def compute_bm25(counts: Counter, terms: set[str]) -> int:
        length_norm = 100 - b + b * counts.total() * n_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in terms_by_item.items():
        doc_scores = [
            (doc_id, compute_bm25(counts, terms)) for doc_id, counts in doc_term_counts
        ]
        doc_scores.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0]))
        ranking.update(
            (item_id, rank, *hit)
            for rank, hit in enumerate(doc_scores[:top_k], 1)
            if hit[1] > 0
        )
    return ranking


def collect_ranking(ranked_df) -> Counter:
    return Counter(map(tuple, ranked_df.collect()))


def test_benchmark_matches_equal_brute_force(spark):
    input_dir = data_dir("sf0.01")
    docs, items = (
        list(
            zip(
                *pq.read_table(f"{input_dir}/{name}.parquet")
                .select([0, 1])
                .to_pydict()
                .values()
            )
        )
        for name in ("documents", "benchmark")
    )
    ranked_df = queries.benchmark_matches(spark, input_dir)
    assert [dtype for _, dtype in ranked_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_ranking(ranked_df) == reference_ranking(docs, items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_handles_edge_cases_ties_and_duplicates_across_block_sizes(spark, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(5 + 7 * n, n, 60) for n in range(40)),
        make_random_text(60_000, 1),
    ]
    tied_ids = (None, None, 7, 7, -(2**63), 2**63 - 1, *range(90, 95))
    docs = [*enumerate(texts, 100), *((doc_id, "One two, ÀB!") for doc_id in tied_ids)]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + n % 6, make_random_text(4, n, 60)) for n in range(9)),
    ]
    items += [(None, "TWO àb ÀB"), (None, "end"), (40, "absent"), (4, "one")]
    ranked_df = retrieve_top_documents(
        add_conflicting_columns(
            make_docs_df(spark, docs), "score", "rank", "item_id", "terms"
        ),
        add_conflicting_columns(
            make_benchmark_df(spark, items), "doc_id", "pile", "part"
        ),
        block_bytes=block_bytes,
    )
    assert collect_ranking(ranked_df) == reference_ranking(docs, items)


def test_supports_custom_bm25_params_and_string_ids(spark):
    docs = [(n, make_random_text(10 + n, n, 30)) for n in range(30)]
    items = [("é", make_random_text(5, 99, 30))]
    ranked_df = retrieve_top_documents(
        make_docs_df(spark, docs),
        make_benchmark_df(spark, items, "string"),
        3,
        Bm25Params(12, 75),
    )
    assert collect_ranking(ranked_df) == reference_ranking(docs, items, 3, 12, 75)


def test_term_in_every_document_of_large_corpus_has_zero_idf(spark):
    docs_df = make_corpus_df(spark, ["same"] * 600)
    assert retrieve_top_documents(
        docs_df, make_benchmark_df(spark, [(1, "same")])
    ).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert retrieve_top_documents(
        make_corpus_df(spark, []), make_benchmark_df(spark, [(1, "one")])
    ).isEmpty()
    assert retrieve_top_documents(
        make_corpus_df(spark, ["one"]), make_benchmark_df(spark, [])
    ).isEmpty()


def test_blocks_are_size_bounded_and_contain_each_item_once(spark):
    items = [(n % 50, make_random_text(12, n)) for n in range(60)]
    blocks = list(iter_item_blocks(make_benchmark_df(spark, items), 2500))
    assert sorted(
        item_id for block in blocks for item_id in block.ids.to_pylist()
    ) == list(range(50))
    for block in blocks:
        ids_after_first = sorted(block.ids.to_pylist())[1:]
        assert (
            sum(
                len(text) + ROW_OVERHEAD_BYTES
                for item_id, text in items
                if item_id in ids_after_first
            )
            < 2500
        )
