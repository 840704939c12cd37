"""Pack tokenized documents into training sequences with bounded-space best-fit bin packing.

Each partition streams its documents through a fixed number of open sequences (bins). Each piece
goes into the sequence with the tightest fit. If none has room, the fullest is emitted and replaced
with a new one. Sequences still open at the end are merged across partitions, and only these are
shuffled (Csirik and Johnson, "Bounded space on-line bin packing: best is better than first").
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.llm import word_memo
from cubeyard.llm.arrays import chunks
from cubeyard.llm.byte_bpe import ID_DTYPE, Encoder
from cubeyard.llm.frames import doc_id, materialize, text_bytes

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long, leftover boolean"
)
# Number of partitions whose leftover pieces are repacked together in one task.
MERGED_PARTITIONS = 8


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 1,
    open_windows: int = 32,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A
    piece holds ``length`` tokens from position ``start``, stored in ``ids`` as little-endian
    uint32, at ``offset`` in sequence ``sequence_id``. Every token belongs to exactly one piece.

    ``open_windows`` limits the number of open sequences. A document is split only if it is longer
    than a sequence, or to fill one that would otherwise need more than ``max_padding`` padding
    tokens. Ties between equally full sequences go to the one that reached that size first.

    Null text is treated as empty and yields only ``end_id``. All rows are packed, including
    duplicates and rows with null ids. Empty input gives empty output. Other columns are ignored.
    """
    if min(sequence_length, open_windows) < 1:
        raise ValueError(
            "Packing needs at least one open window with room for a token."
        )
    tokenizer_file = word_memo.read_tokenizer_file(tokenizer_path, "byte_bpe_50k.json")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"file": tokenizer_file}
    )
    end_bytes = np.array([end_id], ID_DTYPE).tobytes()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_memo.get_or_build_per_worker(broadcast_tokenizer, Encoder)
        stream_id = 2 * TaskContext.get().partitionId()
        packer = Packer(stream_id, sequence_length, open_windows, max_padding)
        for batch in batches:
            for rows, texts in chunks(batch["text"], word_memo.CHUNK_BYTES):
                for key, ids in zip(
                    batch["doc_id"][rows].to_pylist(), encoder.encode(texts)
                ):
                    packer.place(Piece(key, len(ids) + 1, 0, ids.tobytes() + end_bytes))
                yield packer.take_emitted()
        yield packer.take_open()

    def repack_leftovers(group_key: tuple, leftovers: pa.Table) -> pa.Table:
        packer = Packer(
            2 * group_key[0].as_py() + 1, sequence_length, open_windows, max_padding
        )
        sorted_pieces = leftovers.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        for piece in sorted_pieces.select(Piece._fields).to_pylist():
            packer.place(Piece(**piece))
        return pa.Table.from_batches([packer.take_emitted(), packer.take_open()])

    texts = docs.select(doc_id(), text_bytes().alias("text"))
    pieces = materialize(texts.mapInArrow(pack_partition, PIECE_SCHEMA), "pieces")
    repacked_df = (
        pieces.filter("leftover")
        .withColumn(
            "merge_group",
            F.expr(f"shiftright(sequence_id, 33) div {MERGED_PARTITIONS}"),
        )
        .groupBy("merge_group")
        .applyInArrow(repack_leftovers, PIECE_SCHEMA)
    )
    return pieces.filter("NOT leftover").unionByName(repacked_df).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded ``ids``, ``n_tokens`` and piece ``offsets``."""
    padding = np.array([pad_id], ID_DTYPE).tobytes()
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        F.rpad(
            concatenated_ids, sequence_length * ID_DTYPE.itemsize, F.lit(padding)
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_DTYPE.itemsize

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        ids = memoryview(self.ids)
        byte_offset = length * ID_DTYPE.itemsize
        head = Piece(self.doc_id, self.doc_tokens, self.start, bytes(ids[:byte_offset]))
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, ids[byte_offset:]
        )


@dataclass
class _OpenSequence:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head, remainder = piece.cut(min(self.room, piece.length))
        self.pieces.append(head)
        self.room -= head.length
        return remainder


class Packer:
    """Best-fit packer for one stream of pieces. Sequence ids carry ``stream_id`` in their high bits."""

    def __init__(
        self, stream_id: int, capacity: int, open_windows: int, max_padding: int
    ):
        self._capacity = capacity
        self._limit = open_windows
        self._max_padding = max_padding
        self._sequence_ids = count(stream_id << 32)
        self._open: list[_OpenSequence] = []
        self._emitted: list[_OpenSequence] = []

    def place(self, piece: Piece) -> None:
        sort_key = attrgetter("room")
        while piece.length:
            best_fit_index = bisect_left(self._open, piece.length, key=sort_key)
            if best_fit_index < len(self._open):
                sequence = self._open.pop(best_fit_index)
            elif piece.length >= self._capacity or len(self._open) < self._limit:
                sequence = _OpenSequence(self._capacity)
            elif (sequence := self._open.pop(0)).room <= self._max_padding:
                self._emitted.append(sequence)
                continue
            piece = sequence.fill(piece)
            if sequence.room:
                insort(self._open, sequence, key=sort_key)
            else:
                self._emitted.append(sequence)

    def take_emitted(self) -> pa.RecordBatch:
        sequences, self._emitted = self._emitted, []
        return self._rows(sequences, leftover=False)

    def take_open(self) -> pa.RecordBatch:
        sequences, self._open = self._open, []
        return self._rows(sequences, leftover=True)

    def _rows(self, sequences: list[_OpenSequence], leftover: bool) -> pa.RecordBatch:
        pieces, sequence_ids, offsets = [], [], []
        for sequence, sequence_id in zip(sequences, self._sequence_ids):
            offset = 0
            for piece in sequence.pieces:
                pieces.append(piece)
                sequence_ids.append(sequence_id)
                offsets.append(offset)
                offset += piece.length
        metadata_fields = ("doc_id", "start", "length", "doc_tokens")
        return pa.record_batch(
            {
                **{
                    name: pa.array(map(attrgetter(name), pieces), pa.int64())
                    for name in metadata_fields
                },
                "ids": pa.array([piece.ids for piece in pieces], pa.binary()),
                "sequence_id": pa.array(sequence_ids, pa.int64()),
                "offset": pa.array(offsets, pa.int64()),
                "leftover": pa.repeat(leftover, len(pieces)),
            }
        )
