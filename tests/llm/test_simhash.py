"""Tests for SimHash, covering-code search and connected components against brute force."""

import random
from itertools import combinations, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from cubeyard.llm import components, covering, frames, simhash
from cubeyard.sources.schemas import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    make_docs_df,
    make_random_text,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import collect_sorted

UINT64_MODULUS = 2**64


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return {node: min(group) for node, group in groups.items()}


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    base_text = make_random_text(600, 1)
    texts = [
        *load_sample_texts(),
        *EDGE_CASE_TEXTS,
        *(f"{base_text} {make_random_text(n, n)}" for n in range(0, 60, 3)),
    ]
    hashes = [reference_simhash(text) for text in texts]
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    docs_df = add_conflicting_columns(
        make_corpus_df(spark, texts), "fingerprint", "component_id", "identity"
    )
    rows_by_id = collect_by_doc_id(simhash.group_near_duplicates(docs_df))
    assert [
        rows_by_id[doc_id].fingerprint % UINT64_MODULUS for doc_id in doc_ids
    ] == hashes
    assert {
        doc_id: rows_by_id[doc_id].component_id for doc_id in doc_ids
    } == reference_connected_components(doc_ids, edges)
    assert any(hashes[a] != hashes[b] for a, b in edges)


def test_chunked_fingerprint_of_long_text_matches_reference(spark):
    text = "a b c d " * 20_000 + "e " * 70_000
    assert make_corpus_df(spark, [text]).select(simhash.fingerprint()).first()[
        0
    ] % UINT64_MODULUS == reference_simhash(text)


@pytest.mark.parametrize(("blocks", "tile"), [(3, 1000), (3, 5), (2, 20), (5, 1000)])
def test_components_match_brute_force_across_block_and_tile_settings(
    spark, monkeypatch, blocks, tile
):
    monkeypatch.setattr(covering, "TILE", tile)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", tile)
    rng, fingerprints = random.Random(blocks), set()
    for n_neighbors in (60, *[1] * 150):
        center = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.choice((1, 3, 4, 4, 5)))
            for _ in range(n_neighbors)
        )
        fingerprints |= {
            center,
            *(center ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    nodes = [value - UINT64_MODULUS // 2 for value in fingerprints]
    expected_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % UINT64_MODULUS).bit_count() <= 4
    ]
    edges = collect_sorted(
        covering.find_near_duplicate_edges(
            make_fingerprints_df(spark, nodes), 4, blocks
        )
    )
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, expected_edges)


def make_fingerprints_df(spark, nodes):
    return create_literal_df(spark, [(node,) for node in nodes], "fingerprint long")


def count_comparisons(anchored_df) -> int:
    pair_counts_df = anchored_df.groupBy("anchor").agg(
        F.expr("count(*) * count_if(resides) AS n_pairs")
    )
    return pair_counts_df.agg(F.sum("n_pairs")).first()[0]


def test_splitting_hot_anchors_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(covering, "TILE", 16)
    rng = random.Random(7)
    # Unrelated fingerprints that all collide on the lowest block. Half of them also collide on
    # the first band of a split.
    masks = (
        (1 << 21) - 1,
        (1 << 21) - 1 | covering.build_band_masks(5, 0)[0] % UINT64_MODULUS,
    )
    colliding = [rng.getrandbits(64) | mask for mask in masks for _ in range(150)]
    bit_flips = (rng.sample(range(64), rng.choice((3, 4, 4, 5))) for _ in colliding)
    neighbors = [
        value ^ sum(1 << bit for bit in bits)
        for value, bits in zip(colliding, bit_flips)
    ]
    # These differ by two bits in each of the other blocks, so only the hot anchor can match them.
    hot_anchor_neighbors = [
        v ^ (3 << rng.randrange(21, 41)) ^ (3 << rng.randrange(42, 63))
        for v in colliding
    ]
    near_duplicates = [1 << bit for bit in range(64)]
    nodes = [
        value - UINT64_MODULUS // 2
        for value in {*colliding, *neighbors, *hot_anchor_neighbors, *near_duplicates}
    ]
    expected_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % UINT64_MODULUS).bit_count() <= 4
    ]
    edges = collect_sorted(
        covering.find_near_duplicate_edges(make_fingerprints_df(spark, nodes), 4, 3)
    )
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, expected_edges)


def test_block_collisions_do_not_cause_all_pairs_comparison(spark):
    skewed_df = spark.range(4000).select(
        F.shiftleft(F.xxhash64("id"), 21).alias("fingerprint")
    )
    assert count_comparisons(covering.assign_anchors(skewed_df, 4, 3)) < 4000**2 / 40


@pytest.mark.parametrize("shares", [1, 4, 5, 64])
def test_band_masks_cover_each_bit_exactly_once(shares):
    for level in range(7):
        masks = [
            mask % UINT64_MODULUS for mask in covering.build_band_masks(shares, level)
        ]
        assert (sum(masks), sum(mask.bit_count() for mask in masks)) == (
            UINT64_MODULUS - 1,
            64,
        )


@pytest.mark.parametrize("width", [12, 21, 22, 32])
def test_every_value_has_codeword_within_covering_radius(width):
    assert all(
        error_patterns[0].bit_count() <= 1
        for error_patterns in covering.build_syndrome_table(width, 2)
    )


def test_connected_components_of_long_chains_and_large_star(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 50)
    shuffled_nodes = random.Random(0).sample(range(1000, 1100), 100)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled_nodes),
        *((999, leaf) for leaf in range(500, 800)),
    ]
    edges_df = create_literal_df(
        spark, [(max(edge), min(edge)) for edge in edges], components.EDGE_SCHEMA
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted(components.find_component_roots(edges_df)) == sorted(
        i for i in expected.items() if i[0] != i[1]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c, d = (make_random_text(300, seed) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (7, a),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
        (9, d.upper()),
        (8, d),
    ]
    docs_df = add_conflicting_columns(
        make_docs_df(spark, [*rows, (3, None), (4, "")]), "fingerprint", "leader"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, b), (3, None), *sorted([(5, a), (5, c)]), (8, d)]
    assert collect_sorted(deduplicated_df, "doc_id", "text", "fingerprint") == [
        (*row, "mine") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.group_near_duplicates(make_docs_df(spark, [])).count() == 0
