"""SentencePiece encoding and decoding with the tokenizers library, including parity checks.

``piece_model`` converts the model file to a tokenizer, which normalizes, encodes and decodes in
multithreaded batches. The sentencepiece library serves only as the reference for parity checks.
Pieces never cross word boundaries, so checking each distinct word once validates entire texts.
"""

from operator import ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import normalizers

from cubeyard.llm import word_memo
from cubeyard.llm.arrays import (
    Texts,
    lengths_to_offsets,
    chunks,
    slices_by_weight,
    segment_sums,
)
from cubeyard.llm.frames import text_bytes, with_struct_fields
from cubeyard.llm.piece_model import (
    CONTROL,
    SPACE_MARKER,
    NO_NORMALIZATION_OVERRIDE,
    PieceModel,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
ENCODED_SCHEMA = (
    "ids array<int>, n_tokens long, parity boolean, n_disputed long, round_trip boolean"
)
DECODE_BATCH_SIZE = 1 << 18


def encode_documents(
    docs: DataFrame, model_path: str | None = None, threads: int = 2
) -> DataFrame:
    """Tokenize ``text`` and add ``ids``, ``n_tokens``, and parity and round-trip check columns.

    ``parity`` is true if sentencepiece produces the same normalized text and the same ids for
    every word; ``n_disputed`` counts the mismatches. ``round_trip`` is true if the ids decode to
    the original text. It is false if normalization changes the text or it contains the space marker.

    Null or empty text yields no ids, and strings like ``<s>`` are treated as plain text. Rows are
    encoded independently, including duplicates, and empty input returns an empty DataFrame.
    Existing columns with the output names are overwritten.
    """
    broadcast_model = _broadcast_model(docs, model_path)

    @F.arrow_udf(ENCODED_SCHEMA)
    def encode(texts: pa.Array) -> pa.Array:
        encoder = word_memo.get_or_build_per_worker(
            broadcast_model, lambda file: _Encoder(file, threads)
        )
        batches = chunks(texts, word_memo.CHUNK_BYTES)
        return pa.concat_arrays([encoder.encode(batch) for _, batch in batches])

    return with_struct_fields(docs, encode(text_bytes()))


def decode_documents(
    encoded_df: DataFrame, model_path: str | None = None, threads: int = 2
) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting any existing one.

    Null ``ids`` decode to an empty string. Control tokens are skipped, null and out-of-range ids
    map to the unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_model = _broadcast_model(encoded_df, model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        decoder = word_memo.get_or_build_per_worker(
            broadcast_model, lambda file: _Decoder(file, threads)
        )
        row_slices = slices_by_weight(
            pc.list_value_length(ids).to_numpy(), DECODE_BATCH_SIZE
        )
        return pa.array(
            [text for rows in row_slices for text in decoder.decode(ids[rows])],
            pa.string(),
        )

    ids = F.coalesce(F.col("ids"), F.array()).cast("array<int>")
    return encoded_df.withColumn("text", decode(ids))


def _broadcast_model(df: DataFrame, model_path: str | None):
    model_bytes = word_memo.read_tokenizer_file(model_path, DEFAULT_MODEL)
    PieceModel.parse(model_bytes)
    return df.sparkSession.sparkContext.broadcast({"file": model_bytes})


class _Encoder:
    def __init__(self, file: bytes, threads: int):
        word_memo.set_tokenizer_threads(threads)
        model = PieceModel.parse(file)
        steps = model.cleaning_steps()
        self._cleaner = normalizers.Sequence(steps) if steps else None
        self._prefix = " " * model.dummy_prefix
        self._by_words = model.splits_at_words()
        self._tokenizer = model.tokenizer(normalizing=False)
        self._original = SentencePieceProcessor(model_proto=file)
        self._original_on_words = SentencePieceProcessor(
            model_proto=file + NO_NORMALIZATION_OVERRIDE
        )
        self._memo = word_memo.WordCache(self._encode_words)

    def encode(self, texts: Texts) -> pa.StructArray:
        normalized, is_mismatch, is_lossy = zip(
            *map(self._normalize, texts.to_arrow().to_pylist())
        )
        normalized = Texts.of(pa.array(normalized, pa.large_string()))
        is_space = normalized.data == 0x20
        words, offsets = self._memo.look_up(
            normalized, is_space & ~np.roll(is_space, 1) & self._by_words
        )
        ids = word_memo.concat_ids_by_text(words, offsets)
        parity_errors, round_trip_errors = (
            segment_sums(words.field(name).to_numpy(zero_copy_only=False), offsets)
            + normalization_errors
            for name, normalization_errors in (
                ("disputed", is_mismatch),
                ("garbled", is_lossy),
            )
        )
        fields = {
            "ids": ids,
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
            "parity": parity_errors == 0,
            "n_disputed": parity_errors,
            "round_trip": round_trip_errors == 0,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _normalize(self, raw_bytes: bytes) -> tuple[str, bool, bool]:
        """Return the normalized text (markers as spaces), a parity mismatch flag and a lossy flag."""
        text = raw_bytes.decode(errors="replace")
        cleaned = (
            self._cleaner.normalize_str(text) if self._cleaner else text
        ).replace(SPACE_MARKER, " ")
        normalized = cleaned and self._prefix + cleaned
        reference = (
            self._original.normalize(text).replace(SPACE_MARKER, " ")
            if self._cleaner
            else normalized
        )
        return normalized, normalized != reference, cleaned.encode() != raw_bytes

    def _encode_words(self, words: list[str]) -> pa.StructArray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        reference_ids = self._original_on_words.encode(words, num_threads=1)
        fields = {
            "ids": pa.array(ids, pa.list_(pa.int32())),
            "disputed": pa.array(map(ne, ids, reference_ids), pa.bool_()),
            "garbled": pa.array(
                map(ne, words, self._tokenizer.decode_batch(ids)), pa.bool_()
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class _Decoder:
    def __init__(self, file: bytes, threads: int):
        word_memo.set_tokenizer_threads(threads)
        model = PieceModel.parse(file)
        self._size = len(model.entries)
        self._unknown = model.unknown_id()
        self._tokenizer = model.tokenizer()
        self._tokenizer.add_special_tokens(
            [e.text for e in model.entries if e.kind == CONTROL]
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        ids_by_text = np.split(
            ids, lengths_to_offsets(id_lists.value_lengths().to_numpy())[1:-1]
        )
        return self._tokenizer.decode_batch(
            [text_ids.tolist() for text_ids in ids_by_text]
        )
