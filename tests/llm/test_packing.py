"""Test sequence packing against the reference tokenizer, and the window placement rules."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cubeyard.llm import packing, word_memo
from cubeyard.llm.arrays import Texts
from cubeyard.llm.byte_bpe import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_docs_df,
    make_random_text,
    load_sample_texts,
    add_conflicting_columns,
)

FRAGMENTS = [*" \n\t.,!'<|1aZé日  　\0", "  ", "'s", " the", "<|endoftext|>", "x" * 8]


@pytest.fixture(scope="module")
def tokenizer_file():
    return word_memo.read_tokenizer_file(None, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_buffer(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(tokenizer_file)


def assert_valid_packing(pieces, texts, tokenizer, capacity) -> dict[int, int]:
    """Assert that pieces cover documents and sequences without gaps or overlaps; return sequence lengths."""
    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, 4 * piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for doc_id, text in enumerate(texts):
        assert ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(ids_by_doc[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    actual = encoder.encode(Texts.of(pa.array(texts)))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_encoding_stays_correct_under_cache_eviction(
    monkeypatch, tokenizer_file, tokenizer
):
    monkeypatch.setattr(word_memo, "SLOT_BITS", 4)
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 9000)
    small_cache_encoder = Encoder(tokenizer_file)
    for text in load_sample_texts()[:30]:
        assert (
            small_cache_encoder.encode(Texts.of(pa.array([text])))[0].tolist()
            == tokenizer.encode(text).ids
        )


def test_packs_every_token_once_with_little_padding(spark, tokenizer):
    texts = [*load_sample_texts(), *EDGE_CASE_TEXTS, make_random_text(60_000, 1)]
    docs = add_conflicting_columns(
        make_corpus_df(spark, texts), "ids", "length", "leftover"
    )
    packed_df = packing.pack_documents(docs)
    sequence_lengths = assert_valid_packing(packed_df.collect(), texts, tokenizer, 2048)
    assert sum(sequence_lengths.values()) > 0.97 * 2048 * len(sequence_lengths)
    for sequence in packing.assemble_sequences(packed_df, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert (len(ids), sequence.n_tokens) == (
            2048,
            sequence_lengths[sequence.sequence_id],
        )
        assert set(ids[sequence.n_tokens :]) <= {7}


def test_merges_leftovers_from_all_partitions_into_one_sequence(spark):
    rows = [(1, "same"), (1, "same"), (None, "no id"), (2, None), (3, "")]
    pieces = packing.pack_documents(make_docs_df(spark, rows, 5)).collect()
    assert len(pieces) == 5 and len({piece.sequence_id for piece in pieces}) == 1
    assert packing.pack_documents(make_docs_df(spark, [])).count() == 0


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.pack_documents(
        make_corpus_df(spark, EDGE_CASE_TEXTS, 1), path, 64
    ).collect()
    assert_valid_packing(pieces, EDGE_CASE_TEXTS, Tokenizer.from_file(path), 64)


def pack_documents(lengths, **kwargs):
    packer = packing.Packer(0, **kwargs)
    for doc_id, length in enumerate(lengths):
        packer.place(packing.Piece(doc_id, length, 0, bytes(4 * length)))
    return [
        list(zip(rows["doc_id"].to_pylist(), rows["length"].to_pylist()))
        for rows in (packer.take_emitted(), packer.take_open())
    ]


def test_places_piece_in_best_fit_window_or_emits_fullest_window():
    emitted, still_open = pack_documents(
        [6, 7, 2, 5], capacity=10, open_windows=2, max_padding=1
    )
    assert (emitted, still_open) == ([(1, 7), (2, 2)], [(0, 6), (3, 5)])


def test_splits_piece_to_fill_window_exceeding_max_padding():
    emitted, still_open = pack_documents(
        [6, 7, 5], capacity=10, open_windows=2, max_padding=1
    )
    assert (emitted, still_open) == ([(1, 7), (2, 3)], [(0, 6), (2, 2)])


def test_open_window_count_is_bounded():
    lengths = random.Random(0).choices(range(1, 300), k=2000)
    _, still_open = pack_documents(
        lengths, capacity=100, open_windows=4, max_padding=100
    )
    assert sum(length for _, length in still_open) < 4 * 100


def reference_best_fit(
    lengths: list[int], capacity: int, max_open: int
) -> list[list[int]]:
    """Return each window's document IDs, without splitting. Open windows are ordered least recently updated first."""

    def count_tokens(window: list[int]) -> int:
        return sum(lengths[doc_id] for doc_id in window)

    closed_windows, open_windows = [], []
    for doc_id, length in enumerate(lengths):
        candidates = [
            window
            for window in open_windows
            if count_tokens(window) + length <= capacity
        ]
        if not candidates and len(open_windows) == max_open:
            closed_windows.append(
                open_windows.pop(
                    open_windows.index(max(open_windows, key=count_tokens))
                )
            )
        window = (
            open_windows.pop(open_windows.index(max(candidates, key=count_tokens)))
            if candidates
            else []
        )
        window.append(doc_id)
        (closed_windows if count_tokens(window) == capacity else open_windows).append(
            window
        )
    return sorted(closed_windows + open_windows)


def test_placement_matches_bounded_space_best_fit_reference():
    for seed in range(50):
        lengths = np.random.default_rng(seed).integers(1, 20, 80).tolist()
        packer = packing.Packer(0, capacity=20, open_windows=3, max_padding=20)
        windows = {}
        for doc_id, length in enumerate(lengths):
            packer.place(packing.Piece(doc_id, length, 0, bytes(4 * length)))
        for piece in packer.take_emitted().to_pylist() + packer.take_open().to_pylist():
            windows.setdefault(piece["sequence_id"], []).append(piece["doc_id"])
        assert sorted(windows.values()) == reference_best_fit(lengths, 20, 3)
