"""Test the rebuilt tokenizer against the SentencePiece library on full texts."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from cubeyard.llm import pieces, word_memo
from cubeyard.llm.arrays import Texts
from cubeyard.llm.piece_model import PieceModel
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

# Protobuf messages appended to a model to override its algorithm or whitespace handling.
MODEL_VARIANTS = {
    "bpe": b"",
    "unigram": bytes(
        [2 << 3 | 2, 5, 3 << 3, 1, 0x98, 0x02, 1, 3 << 3 | 2, 2, 4 << 3, 0]
    ),
    "squeezing": bytes([3 << 3 | 2, 2, 4 << 3, 1]),
    "unprefixed": bytes([3 << 3 | 2, 2, 3 << 3, 0]),
}


def build_model_bytes(variant: str = "bpe") -> bytes:
    model_bytes = word_memo.read_tokenizer_file(None, pieces.DEFAULT_MODEL)
    if variant != "unigram":
        return model_bytes + MODEL_VARIANTS[variant]
    # Reuse the same pieces, replacing the merge ranks with synthetic log probabilities.
    rng, entries = random.Random(0), b""
    for text, _, piece_type in PieceModel.parse(model_bytes).entries:
        piece_bytes = text.encode()
        score = struct.pack("<f", rng.uniform(-12, -6))
        entry = bytes(
            [
                1 << 3 | 2,
                len(piece_bytes),
                *piece_bytes,
                2 << 3 | 5,
                *score,
                3 << 3,
                piece_type,
            ]
        )
        entries += bytes([1 << 3 | 2, len(entry)]) + entry
    return entries + MODEL_VARIANTS[variant]


def test_parsed_model_matches_sentencepiece_vocabulary():
    reference = SentencePieceProcessor(model_proto=build_model_bytes())
    model = PieceModel.parse(build_model_bytes())
    expected = [
        (reference.id_to_piece(n), reference.get_score(n))
        for n in range(len(reference))
    ]
    assert [entry[:2] for entry in model.entries] == expected
    assert model.byte_fallback and model.dummy_prefix and model.splits_at_words()


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_standalone_rebuilt_tokenizer_matches_sentencepiece(variant):
    reference = SentencePieceProcessor(model_proto=build_model_bytes(variant))
    rebuilt = PieceModel.parse(build_model_bytes(variant)).tokenizer()
    texts = [*(text[:60] for text in load_sample_texts()), "", "日本語 😀 <s>"]
    # Ignore order for unigram: paths that reorder the same pieces (e.g. in '&&&') tie exactly.
    normalize = sorted if variant == "unigram" else list
    for text in texts:
        assert normalize(rebuilt.encode(text).ids) == normalize(reference.encode(text))
    assert [rebuilt.decode(ids) for ids in reference.encode(texts)] == reference.decode(
        reference.encode(texts)
    )


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_document_encoding_and_decoding_match_sentencepiece(spark, tmp_path, variant):
    path = tmp_path / "pieces.model"
    path.write_bytes(build_model_bytes(variant))
    reference = SentencePieceProcessor(model_file=str(path))
    whitespace_text = "".join("x" + " " * n for n in range(40))
    texts = [
        *load_sample_texts()[:40],
        *EDGE_CASE_TEXTS,
        whitespace_text,
        "a▁b ▁ c",
        make_random_text(30_000, 1),
    ]
    docs = add_conflicting_columns(make_corpus_df(spark, texts, 2), "ids", "round_trip")
    encoded_df = pieces.encode_documents(docs, str(path))
    actual = collect_by_doc_id(pieces.decode_documents(encoded_df, str(path)))
    for doc_id, text in enumerate(texts):
        expected = reference.encode(text or "")
        if variant == "unigram" and actual[doc_id].ids != expected:
            # SentencePiece sums scores over the full text in float32, so it can misrank near ties.
            actual_score, expected_score = (
                sum(reference.get_score(ids)) for ids in (actual[doc_id].ids, expected)
            )
            assert (
                actual_score >= expected_score - 1e-6
                and reference.decode(expected) == actual[doc_id].text
            )
        else:
            assert actual[doc_id].ids == expected
        assert actual[doc_id].n_tokens == len(actual[doc_id].ids)
        assert actual[doc_id].text == reference.decode(actual[doc_id].ids)
        assert actual[doc_id].round_trip == (actual[doc_id].text == (text or ""))
    if variant == "bpe":
        assert [
            texts[doc_id] for doc_id, row in actual.items() if not row.round_trip
        ] == ["a▁b ▁ c"]
        assert all(row.parity and not row.n_disputed for row in actual.values())


def test_uses_rebuilt_tokenizer_and_reports_parity_mismatch(monkeypatch):
    faulty_tokenizer = Tokenizer(models.WordLevel({"?": 0}, "?"))
    monkeypatch.setattr(PieceModel, "tokenizer", lambda *_, **__: faulty_tokenizer)
    (encoded,) = (
        pieces._Encoder(build_model_bytes(), 1)
        .encode(Texts.of(pa.array(["a b"])))
        .to_pylist()
    )
    assert list(encoded.values()) == [[0, 0], 2, False, 2, False]
    assert pieces._Decoder(build_model_bytes(), 1).decode(pa.array([[0, 0], []])) == [
        "? ?",
        "",
    ]


def test_decodes_null_special_and_out_of_range_ids(spark):
    id_lists = [None, [], [1, 2], [None], [-5, 10**6], [3 + 0xFF], [1, 272, 272]]
    encoded_df = create_literal_df(
        spark, list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    actual = collect_by_doc_id(pieces.decode_documents(encoded_df))
    assert [actual[n].text for n in range(7)] == [
        "",
        "",
        "",
        " ⁇ ",
        " ⁇  ⁇ ",
        "�",
        "the the",
    ]


def test_handles_duplicate_rows_and_empty_input(spark):
    first, second = pieces.encode_documents(
        make_docs_df(spark, [(None, "a b")] * 2)
    ).collect()
    assert first == second
    assert pieces.encode_documents(make_docs_df(spark, [])).collect() == []


def test_rejects_corrupt_model():
    # Synthetic model files, deliberately corrupted for this test.
    for corrupt_bytes in (b"", build_model_bytes()[:1001], b"\xff" * 20, b"\x08\x01"):
        with pytest.raises(ValueError):
            PieceModel.parse(corrupt_bytes)
