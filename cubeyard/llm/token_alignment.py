"""Align the vocabularies of two tokenizers using an inverted bitmap index of token id pairs.

``token_links`` determines which tokens of a text are linked. Each task groups its documents into
blocks and builds an inverted index per block. An id pair gets one compressed bitmap per *bit
plane*, where plane k contains the documents whose link count for that pair has bit k set. Partial
bitmaps from a block's text chunks are OR-merged. The popcount of the OR of a pair's planes is its
document count, and the weighted sum of the planes' popcounts is its link count.

Summing over blocks gives corpus-wide counts. These are joined back to the blocks, whose posting
lists map them to documents. Texts are read and encoded once, and are never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.llm import word_memo
from cubeyard.llm.arrays import (
    lengths_to_offsets,
    chunks,
    segment_ids,
    slices_by_weight,
    ranges,
    run_offsets,
    segment_sums,
)
from cubeyard.llm.bitmaps import BITMAP_WIDTH, Bitmaps
from cubeyard.llm.frames import doc_id, materialize, text_bytes
from cubeyard.llm.token_links import ID_BITS, ID_MASK, Aligner, AlignmentGroups

DEFAULT_A = "byte_bpe_50k.json"
DEFAULT_B = "piece_bpe_32k.model"
PAIR_KEY = ["a_id", "b_id"]
# A block is flushed when it reaches ``BITMAP_WIDTH`` documents or this many bytes of text.
BLOCK_BYTES = 8 << 20
CHUNK_BYTES = 1 << 19
# Frequent pairs occur in every block, so the join is salted by zones of about this many blocks.
BLOCKS_PER_ZONE = 1024
PLANE_BITS = 6
WORD_BATCH_SIZE = 1 << 16

_DOCUMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
)
_INDEX_SCHEMA = f"""block long, a_id int, b_id int, n_documents long, n_links long, planes array<binary>,
    member int, {_DOCUMENT_SCHEMA}"""
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


class Alignment(NamedTuple):
    """The vocabulary mapping (``pairs``) and per-document scores of typicality (``documents``).

    ``pairs`` has ``a_id``, ``b_id``, the pair's document frequency ``n_documents``, its link count
    ``n_links``, and ``is_best``, true if no pair with the same A id occurs in more documents.

    ``documents`` has ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (the number of links whose pair is best), ``count_sum`` (the sum of ``n_documents``
    over its links), and ``groups_sha256`` (a digest of its grouped token ids).
    """

    pairs: DataFrame
    documents: DataFrame


def align_tokenizers(
    docs: DataFrame,
    a_path: str | None = None,
    b_path: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Alignment:
    """Align a byte-level tokenizer file (A) with a SentencePiece model (B) over all ``docs``.

    Special token strings are treated as plain text. A text that is null, empty, or does not
    round-trip through both tokenizers has no tokens, so it gets zero counts and an empty digest.
    Every input row gets its own result, including duplicates and rows with a null id. Empty input
    gives two empty DataFrames. Other columns are ignored.
    """
    files = word_memo.read_tokenizer_file(
        a_path, DEFAULT_A
    ), word_memo.read_tokenizer_file(b_path, DEFAULT_B)
    broadcast = docs.sparkSession.sparkContext.broadcast({"file": files})
    texts = docs.select(doc_id(), text_bytes().alias("text"))
    index = materialize(
        texts.mapInArrow(
            partial(_build_inverted_index, broadcast, block_bytes), _INDEX_SCHEMA
        ),
        "pair-bitmaps",
    )
    n_zones = index.filter("member = 0").count() // BLOCKS_PER_ZONE + 1
    postings = index.filter("a_id IS NOT NULL").withColumn(
        "zone", F.pmod(F.xxhash64("block"), F.lit(n_zones))
    )
    pairs = _count_pairs(postings)
    pairs_by_zone = pairs.select(
        *PAIR_KEY, "n_documents", "is_best", F.explode("zones").alias("zone")
    )
    # The pairs table grows with the corpus, so force a sort-merge join instead of a broadcast.
    counts = (
        postings.select("block", *PAIR_KEY, "zone")
        .join(pairs_by_zone.hint("merge"), [*PAIR_KEY, "zone"])
        .selectExpr(
            "block AS holder", "a_id AS a", "b_id AS b", "n_documents", "is_best"
        )
    )
    blocks = index.drop("n_documents", "n_links").groupBy("block")
    scored = blocks.cogroup(counts.groupBy("holder")).applyInArrow(
        _score_block,
        f"{_DOCUMENT_SCHEMA}, {', '.join(f'{name} long' for name in _SCORE_COLUMNS)}",
    )
    documents = scored.select(
        "doc_id", "n_a", "n_b", "n_groups", *_SCORE_COLUMNS, "groups_sha256"
    )
    return Alignment(pairs.drop("zones"), documents)


def _count_pairs(postings: DataFrame) -> DataFrame:
    """Aggregate postings into ``Alignment.pairs``, plus the ``zones`` in which each pair occurs."""
    sum_exprs = [F.sum(name).alias(name) for name in ("n_documents", "n_links")]
    zone_counts = postings.groupBy(*PAIR_KEY, "zone").agg(*sum_exprs)
    pairs = zone_counts.groupBy(*PAIR_KEY).agg(
        *sum_exprs, F.collect_list("zone").alias("zones")
    )
    pairs = materialize(pairs, "pair-counts")
    # Safe to broadcast: at most one row per token in A's vocabulary.
    max_counts = F.broadcast(
        pairs.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    )
    pairs_with_max = pairs.join(max_counts, "a_id")
    return pairs_with_max.selectExpr(*pairs.columns, "n_documents = highest AS is_best")


def _build_inverted_index(
    shared: Broadcast, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    aligner = word_memo.get_or_build_per_worker(shared, lambda files: Aligner(*files))
    block_ids = count(TaskContext.get().partitionId() << 32)
    block = _IndexBlock(next(block_ids))
    for batch in batches:
        for rows, texts in chunks(batch["text"], min(CHUNK_BYTES, block_bytes)):
            if (
                block.n_documents + texts.size > BITMAP_WIDTH
                or block.n_bytes >= block_bytes
            ):
                yield from block.rows()
                block = _IndexBlock(next(block_ids))
            groups = aligner.groups(texts)
            block.add(
                batch["doc_id"][rows], groups, aligner.digests(groups), len(texts.data)
            )
    if block.n_documents:
        yield from block.rows()


class _IndexBlock:
    """Buffers a block's documents, numbered by bitmap position, and its pairs' partial bit planes."""

    def __init__(self, block_id: int):
        self.number = block_id
        self.n_documents = 0
        self.n_bytes = 0
        self._documents = []
        self._keys = []
        self._fragments = []

    def add(
        self,
        doc_ids: pa.Array,
        groups: AlignmentGroups,
        digests: list[str],
        n_bytes: int,
    ) -> None:
        members = np.arange(len(doc_ids), dtype=np.int32) + self.n_documents
        doc_columns = {
            "member": members,
            "doc_id": doc_ids.take(np.arange(len(doc_ids))),
            "n_a": np.diff(groups.a.bounds[groups.bounds]),
            "n_b": np.diff(groups.b.bounds[groups.bounds]),
            "n_groups": np.diff(groups.bounds),
            "groups_sha256": digests,
        }
        self._documents.append(pa.table(doc_columns))
        self.n_documents += len(doc_ids)
        self.n_bytes += n_bytes
        pairs, text_idx, counts = groups.links()
        for plane in range(max(int(counts.max(initial=0)).bit_length(), 1)):
            in_plane = np.flatnonzero(counts & 1)
            offsets = run_offsets(pairs[in_plane])
            self._keys.append(pairs[in_plane[offsets[:-1]]] << PLANE_BITS | plane)
            self._fragments.append(Bitmaps.of(members[text_idx[in_plane]], offsets))
            remaining = np.flatnonzero(counts > 1)
            pairs = pairs[remaining]
            text_idx = text_idx[remaining]
            counts = counts[remaining] >> 1

    def rows(self) -> list[pa.RecordBatch]:
        """Return one row per pair and one per document, with nulls in the other row type's columns."""
        table = pa.concat_tables(
            [self._pairs(), *self._documents], promote_options="default"
        )
        return table.add_column(
            0, "block", pa.repeat(self.number, table.num_rows)
        ).to_batches()

    def _pairs(self) -> pa.Table:
        keys = np.concatenate(self._keys)
        order = np.argsort(keys, kind="stable")
        plane_offsets = run_offsets(keys[order])
        planes = Bitmaps.joined(self._fragments).take(order).merged(plane_offsets)
        pairs, plane_idx = np.divmod(keys[order[plane_offsets[:-1]]], 1 << PLANE_BITS)
        pair_offsets = run_offsets(pairs)
        # Plane k is stored at index k of its pair's list, so pad the gaps with empty bitmaps.
        list_offsets = lengths_to_offsets(plane_idx[pair_offsets[1:] - 1] + 1)
        lengths = np.zeros(list_offsets[-1], np.int64)
        lengths[list_offsets[segment_ids(pair_offsets)] + plane_idx] = np.diff(
            planes.bounds
        )
        padded_planes = Bitmaps(planes.words, lengths_to_offsets(lengths)).to_arrow()
        return pa.table(
            {
                "a_id": (pairs[pair_offsets[:-1]] >> ID_BITS).astype(np.int32),
                "b_id": (pairs[pair_offsets[:-1]] & ID_MASK).astype(np.int32),
                "n_documents": planes.merged(pair_offsets).popcounts(),
                "n_links": segment_sums(planes.popcounts() << plane_idx, pair_offsets),
                "planes": pa.ListArray.from_arrays(list_offsets, padded_planes),
            }
        )


def _score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Add each pair's counts to the documents in its bit planes, weighting plane k by 2**k."""
    documents = block.filter(pc.is_valid(block["member"])).sort_by("member")
    pairs = block.select([*PAIR_KEY, "planes"]).drop_null()
    plane_lists = pairs.sort_by([(name, "ascending") for name in PAIR_KEY])[
        "planes"
    ].combine_chunks()
    counts = counts.sort_by([("a", "ascending"), ("b", "ascending")])
    planes = Bitmaps.from_arrow(plane_lists.flatten())
    n_planes = plane_lists.value_lengths().to_numpy()
    link_weights = (1, counts["is_best"].to_numpy(), counts["n_documents"].to_numpy())
    plane_weights = [
        np.repeat(np.ones(len(plane_lists), np.int64) * weight, n_planes)
        << ranges(0, n_planes)
        for weight in link_weights
    ]
    scores = np.zeros((len(_SCORE_COLUMNS), documents.num_rows), np.int64)
    for batch_slice in slices_by_weight(np.diff(planes.bounds), WORD_BATCH_SIZE):
        plane_idx, doc_idx = planes.take(
            np.arange(batch_slice.start, batch_slice.stop)
        ).members()
        for score, weight in zip(scores, plane_weights):
            np.add.at(score, doc_idx, weight[batch_slice][plane_idx])
    doc_stats = documents.select(["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
    return pa.table(
        [*doc_stats.columns, *scores], [*doc_stats.column_names, *_SCORE_COLUMNS]
    )
