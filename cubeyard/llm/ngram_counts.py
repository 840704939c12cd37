"""Compute corpus-wide n-gram counts for every token of every document.

One row per token would make shuffles many times larger than the corpus. Instead, documents are
grouped into blocks of a few megabytes. Each block requests the global count of each of its distinct
n-grams once, sending its local count along. The bucket that owns the n-gram's hash sums the counts
and responds in request order, so responses need no keys. Nothing is pruned, and n-grams are
identified by 64-bit hashes. Request and response rows are passed as ``questions`` and ``answers``.

The number of buckets grows with the corpus, so all-to-all messaging between blocks and buckets
would grow quadratically. Requests are therefore routed through a butterfly network: at each level,
a bucket merges its incoming requests and forwards them to at most ``FAN_OUT`` buckets in the next.
Each bucket sends and receives at most about that many messages, regardless of corpus size or skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from cubeyard.llm.arrays import Texts, lengths_to_offsets, chunks, mix64
from cubeyard.llm.frames import doc_id, materialize, text_bytes

# Document roles: used for counts, used for counts and fitting mixture weights, or scored only.
RETAINED, DELETED, SCORED = range(3)
BLOCK_BYTES = 4 << 20
# Sentinel hashes for the start and end of a document.
START, END = 1, 2
FAN_OUT = 256

# Count columns hold empty bytes when the counts are all zero or not needed.
_REQUEST_SCHEMA = (
    "bucket long, block long, role long, gaps binary, retained binary, deleted binary"
)
_RESPONSE_SCHEMA = """bucket long, block long, role long, trained binary, retained binary,
    n_types long, n_retained_types long"""


class Network(NamedTuple):
    """A butterfly network whose bucket ids have one base-``fan`` digit per level.

    Each hop replaces one digit, most significant first, with that of the hash's destination bucket.
    """

    fan: int
    levels: int

    @classmethod
    def of(cls, min_buckets: int) -> "Network":
        """Return the network with the fewest levels that has at least ``min_buckets`` per level."""
        levels = next(n for n in count(1) if FAN_OUT**n >= min_buckets)
        return cls(math.ceil(round(min_buckets ** (1 / levels), 9)), levels)

    @property
    def buckets(self) -> int:
        return self.fan**self.levels

    def routes(
        self, sender: int, level: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, list[slice]]:
        """Range-partition sorted ``hashes`` at 1-based ``level``; return buckets and slices."""
        stride = self.fan ** (self.levels - level)
        targets = sender + (np.arange(self.fan) - sender // stride % self.fan) * stride
        width = np.uint64((2**64 - 1) // self.buckets)
        lower_bounds = (targets - targets % stride).astype(np.uint64) * width
        edges = np.append(np.searchsorted(hashes, lower_bounds), len(hashes))
        non_empty = np.flatnonzero(np.diff(edges))
        return targets[non_empty], [slice(edges[i], edges[i + 1]) for i in non_empty]


class Block(NamedTuple):
    """Token hashes for a batch of documents, each terminated by ``END``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Block":
        tokens = np.frombuffer(row["vocabulary"], np.uint64)[
            decompress_ints(row["tokens"])
        ]
        return cls(tokens, lengths_to_offsets(decompress_ints(row["lengths"])))

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        hashes = self.tokens
        for _ in range(order - 1):
            hashes = mix64(self.before(hashes, START)) + self.tokens
        return hashes


def tokenize_into_blocks(docs: DataFrame, role: Column) -> DataFrame:
    """Tokenize documents into single-role blocks, each with ``n_docs`` and ``n_tokens``."""
    blocks = docs.select(
        doc_id(), role.alias("role"), text_bytes().alias("text")
    ).mapInArrow(
        _build_blocks,
        "block long, role long, n_docs long, n_tokens long, doc_ids array<long>, "
        "lengths binary, vocabulary binary, tokens binary",
    )
    return materialize(blocks, "token-blocks")


def count_ngrams_by_block(blocks: DataFrame, order: int, min_buckets: int) -> DataFrame:
    """Return n-gram counts as one response row per (bucket, block), for ``lookup_token_counts``.

    Summing ``n_types`` or ``n_retained_types`` gives the corresponding distinct n-gram count.
    """
    network = Network.of(min_buckets)
    staged_requests = []
    requests_df = blocks.drop("doc_ids").mapInArrow(
        partial(_generate_requests, order=order, network=network), _REQUEST_SCHEMA
    )
    for level in range(2, network.levels + 1):
        staged_requests.append(materialize(requests_df, f"questions-{order}"))
        requests_df = (
            staged_requests[-1]
            .groupBy("bucket")
            .applyInArrow(_make_request_forwarder(network, level), _REQUEST_SCHEMA)
        )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _aggregate_counts, _RESPONSE_SCHEMA
    )
    for staged_df in reversed(staged_requests):
        grouped_responses = materialize(
            responses_df, f"relayed-counts-{order}"
        ).groupBy("block")
        responses_df = (
            staged_df.groupBy("bucket")
            .cogroup(grouped_responses)
            .applyInArrow(_route_responses, _RESPONSE_SCHEMA)
        )
    return materialize(responses_df.selectExpr("*", f"{order} AS n"), f"counts-{order}")


def lookup_token_counts(
    block: Block, answers: pa.Table, order: int, column: str
) -> np.ndarray:
    """Return the ``trained`` or ``retained`` count of the n-gram ending at each block token."""
    counts = _unpack_response_counts(answers.filter(pc.field("n") == order), column)
    return counts[np.unique(block.ngrams(order), return_inverse=True)[1]]


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with a byte shuffle followed by Zstandard."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def decompress_ints(data: bytes) -> np.ndarray:
    """Decode the output of ``compress_ints`` into the narrowest unsigned dtype that fits."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return np.frombuffer(planes.T.tobytes(), f"<u{data[0]}")


def _build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << 32
    for block_id, docs in enumerate(_rebatch_by_role(batches), first_id):
        words, bounds = Texts.of(docs["text"]).lowered().words()
        word_ids, vocabulary = words.numbered()
        tokens = np.insert(word_ids + 1, bounds[1:], 0)
        yield pa.record_batch(
            {
                "block": [block_id],
                "role": [docs["role"][0].as_py()],
                "n_docs": [docs.num_rows],
                "n_tokens": [len(tokens)],
                "doc_ids": pa.ListArray.from_arrays([0, docs.num_rows], docs["doc_id"]),
                "lengths": [compress_ints(np.diff(bounds) + 1)],
                "vocabulary": [
                    np.insert(Texts.of(vocabulary).hashes(), 0, END).tobytes()
                ],
                "tokens": [compress_ints(tokens)],
            }
        )


def _rebatch_by_role(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers = {role: [] for role in (RETAINED, DELETED, SCORED)}
    for batch in batches:
        for rows, _ in chunks(batch["text"], BLOCK_BYTES // 8):
            for role, buffer in buffers.items():
                buffer.append(batch[rows].filter(pc.equal(batch["role"][rows], role)))
                if not buffer[-1].num_rows:
                    buffer.pop()
                elif sum(part.nbytes for part in buffer) >= BLOCK_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer.clear()
    yield from (pa.concat_batches(buffer) for buffer in buffers.values() if buffer)


def _generate_requests(
    batches: Iterable[pa.RecordBatch], order: int, network: Network
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        senders = mix64(batch["block"].to_numpy().astype(np.uint64)) % network.buckets
        for i, sender in enumerate(senders.tolist()):
            (row,) = batch.slice(i, 1).to_pylist()
            hashes, counts = np.unique(Block.of(row).ngrams(order), return_counts=True)
            routes = network.routes(sender, 1, hashes)
            yield _build_request_batch(
                row["block"], row["role"], *routes, hashes, {row["role"]: counts}
            )


def _build_request_batch(
    requester_id: int,
    role: int,
    buckets: np.ndarray,
    parts: list[slice],
    hashes: np.ndarray,
    counts: dict[int, np.ndarray],
) -> pa.RecordBatch:
    """Build one request per bucket, with delta-encoded ``hashes`` and local ``counts`` by role."""
    count_columns = {
        name: [
            compress_ints(counts[role_id][part]) if role_id in counts else b""
            for part in parts
        ]
        for name, role_id in (("retained", RETAINED), ("deleted", DELETED))
    }
    return pa.record_batch(
        {
            "bucket": buckets,
            "block": np.full(len(parts), requester_id),
            "role": np.full(len(parts), role),
            "gaps": [
                compress_ints(np.diff(hashes[part], prepend=np.uint64(0)))
                for part in parts
            ],
            **count_columns,
        }
    )


class _Merged(NamedTuple):
    """A bucket's merged requests: the distinct ``hashes`` and their summed counts.

    ``asked`` holds each request row's indices into ``hashes``.
    """

    hashes: np.ndarray
    retained: np.ndarray
    deleted: np.ndarray
    asked: list[np.ndarray]

    @classmethod
    def of(cls, questions: pa.Table) -> "_Merged":
        parts = [
            np.cumsum(decompress_ints(deltas.as_py()), dtype=np.uint64)
            for deltas in questions["gaps"]
        ]
        hashes, inverse = np.unique(np.concatenate(parts), return_inverse=True)
        request_indices = [
            inverse[start:end]
            for start, end in pairwise(
                lengths_to_offsets([len(part) for part in parts])
            )
        ]
        totals = np.zeros((2, len(hashes)), np.uint64)
        for total, name in zip(totals, ("retained", "deleted")):
            for indices, counts in zip(request_indices, questions[name].to_pylist()):
                if counts:
                    total[indices] += decompress_ints(counts)
        return cls(hashes, *totals, request_indices)


def _make_request_forwarder(
    network: Network, level: int
) -> Callable[[pa.Table], pa.Table]:
    def forward_requests(questions: pa.Table) -> pa.Table:
        bucket = questions["bucket"][0].as_py()
        merged = _Merged.of(questions)
        routes = network.routes(bucket, level, merged.hashes)
        counts = {RETAINED: merged.retained, DELETED: merged.deleted}
        # Use the DELETED role so the response includes both trained and retained counts.
        return pa.table(
            _build_request_batch(bucket, DELETED, *routes, merged.hashes, counts)
        )

    return forward_requests


def _aggregate_counts(questions: pa.Table) -> pa.Table:
    merged = _Merged.of(questions)
    counts = merged.retained + merged.deleted, merged.retained
    return _build_response_table(
        questions, merged.asked, *counts, *map(np.count_nonzero, counts)
    )


def _route_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    counts = (
        _unpack_response_counts(answers, name) for name in ("trained", "retained")
    )
    type_counts = (
        pc.sum(answers[name]).as_py() for name in ("n_types", "n_retained_types")
    )
    return _build_response_table(
        questions, _Merged.of(questions).asked, *counts, *type_counts
    )


def _build_response_table(
    questions: pa.Table,
    request_indices: list[np.ndarray],
    trained: np.ndarray,
    retained: np.ndarray,
    n_types: int,
    n_retained_types: int,
) -> pa.Table:
    roles = questions["role"].to_numpy()
    is_first_row = np.arange(len(roles)) == 0
    return pa.table(
        {
            **{name: questions[name] for name in ("bucket", "block", "role")},
            "trained": [compress_ints(trained[indices]) for indices in request_indices],
            "retained": [
                compress_ints(retained[indices]) if role == DELETED else b""
                for indices, role in zip(request_indices, roles)
            ],
            "n_types": is_first_row * n_types,
            "n_retained_types": is_first_row * n_retained_types,
        }
    )


def _unpack_response_counts(answers: pa.Table, column: str) -> np.ndarray:
    """Decompress and concatenate one requester's response counts, in hash order."""
    parts = answers.sort_by("bucket")[column].to_pylist()
    return np.concatenate([decompress_ints(part) for part in parts], dtype=np.float64)
