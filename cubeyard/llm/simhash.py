"""Near-duplicate removal by SimHash (Charikar, 2002), with exact Hamming-distance search.

Identical fingerprints are deduplicated first, so exact duplicates add no search cost. Distinct
fingerprints are matched using a covering code (``covering``) and grouped into connected components.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.llm import components, covering
from cubeyard.llm.frames import (
    doc_id,
    salted_join,
    temp_column_name,
    materialize,
    text_bytes,
)

SEED = 42
SHINGLE_BATCH_SIZE = 65_535


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a signed long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half the shingles, counting duplicates. A text with too few words forms
    a single shingle. Null texts and texts without words have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_bytes())


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_blocks: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum id in the row's connected component, and is null only if all
    ids in the component are null. Repeated rows count as duplicates, and empty input gives empty
    output. Other columns are ignored. ``n_blocks`` overrides the number of blocks used in the
    search, which affects performance but never the result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = _group_fingerprints(fingerprints, max_distance, n_blocks)
    return salted_join(fingerprints, groups, ["fingerprint"], F.col("identity")).select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_blocks: int | None = None,
) -> DataFrame:
    """Keep exactly one row with the minimum id per near-duplicate group, preserving all columns."""
    groups = _group_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, n_blocks
    )
    join_key = temp_column_name("identity")
    # Cast the key to string so its type matches on both sides and the dedup and join share a shuffle.
    representatives = groups.filter("leads").select(
        F.col("leader").cast("string").alias(join_key)
    )
    deduplicated = docs.withColumn(join_key, _row_key().cast("string")).dropDuplicates(
        [join_key]
    )
    return deduplicated.join(representatives, join_key).drop(join_key)


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. It sorts by id, nulls last."""
    id_is_null = F.isnull("doc_id").alias("unnamed")
    return F.struct(id_is_null, doc_id(), F.xxhash64(text_bytes()).alias("text_hash"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(_row_key(), fingerprint(shingle_words)).toDF(
        "identity", "fingerprint"
    )
    return materialize(fingerprints, "fingerprints")


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, n_blocks: int | None
) -> DataFrame:
    """Assign each distinct fingerprint to a connected component.

    ``n_rows`` is the fingerprint's row count, ``leader`` is the row key of the component's
    representative, and ``leads`` is true if the representative has this fingerprint.
    """
    if not 0 <= max_distance < 64 or (n_blocks is not None and not 2 <= n_blocks <= 64):
        raise ValueError("The distance must be 0 to 63 bits, and the blocks 2 to 64.")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("n_rows"), F.min("identity").alias("first")
        ),
        "distinct-fingerprints",
    )
    n_blocks = n_blocks or covering.choose_block_count(distinct.count(), max_distance)
    edges = materialize(
        covering.find_near_duplicate_edges(distinct, max_distance, n_blocks), "links"
    )
    roots = components.find_component_roots(edges).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = with_roots.groupBy("root").agg(
        F.count("*").alias("n_rows"), F.min("first").alias("leader")
    )
    members = with_roots.withColumnRenamed("n_rows", "copies")
    groups = salted_join(
        members, representatives, ["root"], F.col("fingerprint")
    ).selectExpr("fingerprint", "copies AS n_rows", "leader", "first = leader AS leads")
    return materialize(groups, "groups")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])
