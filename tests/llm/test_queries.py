"""Tests for the derived columns of the built-in report queries, and for the README example."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cubeyard.llm import queries, word_memo
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    load_sample_texts,
)
from tests.llm.test_pii import PATTERNS, reference_spans
from tests.llm.test_repeats import reference_removal
from tests.llm.test_simhash import reference_simhash


@pytest.fixture(scope="module")
def texts():
    # The last text has synthetic values that each match two PII rules.
    return [
        *load_sample_texts(),
        *EDGE_CASE_TEXTS,
        "é 1.2.3.4@example.org +0000000 0000000",
    ]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_corpus_df(spark, texts).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_packed_piece_checksums_match_token_ids(spark, texts, folder):
    tokenizer = Tokenizer.from_buffer(
        word_memo.read_tokenizer_file(None, "byte_bpe_50k.json")
    )
    token_ids = [
        np.array([*tokenizer.encode(text or "").ids, 1], "<u4") for text in texts
    ]
    for piece in queries.packed_pieces(spark, folder).collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_pii_spans_are_sorted_by_start_and_counted_by_kind(spark, texts, folder):
    for doc_id, row in collect_by_doc_id(queries.personal_data(spark, folder)).items():
        spans = sorted(reference_spans(texts[doc_id] or ""), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_tokenization_round_trips_every_document(spark, texts, folder):
    assert queries.sentence_pieces(spark, folder).filter("round_trip").count() == len(
        texts
    )


def test_fingerprints_are_16_hex_digits(spark, texts, folder):
    for doc_id, row in collect_by_doc_id(
        queries.near_duplicates(spark, folder)
    ).items():
        assert row.fingerprint == f"{reference_simhash(texts[doc_id]):016x}"


def test_removed_repeats_are_counted_in_bytes(spark, texts, folder):
    rows_by_id = collect_by_doc_id(queries.removed_repeats(spark, folder))
    for doc_id, (spans, kept_bytes) in enumerate(reference_removal(texts, 400)):
        n_bytes = len((texts[doc_id] or "").encode())
        assert rows_by_id[doc_id][1:5] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        assert rows_by_id[doc_id].kept_text.replace("\ufffd", "") == kept_bytes.decode(
            errors="ignore"
        )


def test_basic_policy_checks_word_count_and_repeated_ngrams(spark, texts, folder):
    rows_by_id = collect_by_doc_id(queries.quality_verdicts(spark, folder))
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
        failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
        assert rows_by_id[doc_id].base_failed == failed
        assert not (failed and rows_by_id[doc_id].kept)
        assert rows_by_id[doc_id].kept or rows_by_id[doc_id].failure_bits


def test_language_model_holds_out_one_seventh_of_documents(spark, texts, folder):
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, row in collect_by_doc_id(
        queries.language_model_scores(spark, folder)
    ).items():
        expected_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens[doc_id]
        )
        assert (row.held_out, row.base_score) == (
            held_out[doc_id],
            pytest.approx(expected_score),
        )


def test_readme_example_runs(spark, folder):
    readme = Path(queries.__file__).with_name("README.md").read_text("utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example.replace("/data/corpus", folder), {"spark": spark})
