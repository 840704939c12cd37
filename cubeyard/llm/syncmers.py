"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer (``k`` consecutive UTF-8 bytes) is a closed syncmer if its minimum-hash s-mer (substring of
``s`` bytes) is its first or last. Selection depends only on the k-mer itself, so a passage yields
the same anchors, at the same relative offsets, in every text that contains it. About two in
``k - s + 1`` k-mers are selected, and every window of ``2k - s - 1`` bytes contains at least one
(Edgar, "Syncmers are more sensitive than minimizers", 2021).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.llm.frames import text_bytes

# Long texts are hashed in blocks of this many k-mers. Anchors are context-free, so none are lost.
BLOCK_SIZE = 1 << 14
# Comparing the end s-mers with a few inner ones filters out most k-mers before the full minimum.
PROBES = 6


def extract_anchors(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), k: int = 32, s: int = 8
) -> DataFrame:
    """Return ``keys``, byte ``position`` and ``anchor`` for each closed syncmer in ``text``.

    The anchor is a 64-bit hash of the k-mer. A text with no syncmers, such as one that is null or
    shorter than ``k`` bytes, gets a single anchor for the whole text. Duplicate rows produce
    duplicate anchors, and empty input gives empty output. Key columns must not be named
    ``position`` or ``anchor``.
    """
    return _restore_key_names(_extract_aliased_anchors(docs, keys, k, s), keys)


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), k: int = 32, s: int = 8
) -> DataFrame:
    """Return ``keys`` and ``fingerprint``, a sorted, non-empty array of (position, anchor) pairs.

    Rows with equal keys, including null keys, are treated as one document with the union of their
    anchors. Empty input gives empty output, and other columns are ignored. No shuffle is needed if
    the input is already partitioned by a subset of the keys.
    """
    anchors = _extract_aliased_anchors(docs, keys, k, s)
    # Collecting two primitive arrays is much cheaper than collecting one array of structs.
    collected = anchors.groupBy(*_key_aliases(keys)).agg(
        F.collect_list("position").alias("position"),
        F.collect_list("anchor").alias("anchor"),
    )
    pairs = F.arrays_zip("position", "anchor")
    # The pairs are already sorted and unique unless several rows share the same keys.
    is_sorted_unique = F.col("position") == F.sort_array(F.array_distinct("position"))
    normalized = F.when(is_sorted_unique, pairs).otherwise(
        F.transform(F.array(F.sort_array(pairs)), _deduplicate_sorted)[0]
    )
    return _restore_key_names(
        collected.select(*_key_aliases(keys), normalized.alias("fingerprint")), keys
    )


def fingerprint_digest(fingerprint: Column) -> Column:
    """Hash a fingerprint to 32 hexadecimal digits for equality checks."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), fingerprint)), 16, "0") for seed in (1, 2)
    )
    return F.lower(F.concat(*hex_hashes))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' anchor sets, from 0 to 1."""
    left_anchors = left["anchor"]
    right_anchors = right["anchor"]
    return F.size(F.array_intersect(left_anchors, right_anchors)) / F.size(
        F.array_union(left_anchors, right_anchors)
    )


def align_document_pairs(anchors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Locate the shared passages of each document pair in ``pairs`` (``left_id``, ``right_id``).

    ``anchors`` is the output of ``extract_anchors``. Anchors that occur exactly once in each
    document are matched and grouped by ``shift``, the right position minus the left. Each row has a
    shift, its ``n_anchors``, and their ``first_position`` and ``last_position`` in the left document.
    """
    unique_anchors = (
        anchors.groupBy("doc_id", "anchor")
        .agg(F.min("position").alias("position"), F.max("position").alias("last"))
        .filter("position = last")
    )
    left = unique_anchors.selectExpr("doc_id AS left_id", "anchor", "position")
    right = unique_anchors.selectExpr(
        "doc_id AS right_id", "anchor", "position AS right_position"
    )
    return (
        pairs.select("left_id", "right_id")
        .distinct()
        .join(left, "left_id")
        .join(right, ["right_id", "anchor"])
        .groupBy(
            "left_id", "right_id", F.expr("right_position - position").alias("shift")
        )
        .agg(
            F.count("*").alias("n_anchors"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
    )


def _extract_aliased_anchors(
    docs: DataFrame, keys: Sequence[str], k: int, s: int
) -> DataFrame:
    """Extract anchors as in ``extract_anchors``, leaving the key columns aliased."""
    if not 0 < s < k:
        raise ValueError("The inner length s must be positive and less than k.")
    texts = docs.select(*keys, text_bytes()).toDF(*_key_aliases(keys), "bytes")
    keys, last_offset = _key_aliases(keys), k - s
    n_blocks = f"int(greatest(length(bytes) - {k}, 0) div {BLOCK_SIZE}) + 1"
    # array_repeat shares one value. Referencing the column in the lambda would copy it per element.
    blocks = texts.selectExpr(
        *keys,
        f"length(bytes) < {k + last_offset - 1} AS short",
        f"""posexplode(transform(array_repeat(bytes, {n_blocks}), (held, block) ->
                substring(held, block * {BLOCK_SIZE} + 1, {BLOCK_SIZE + k - 1}))) AS (block, piece)""",
    )
    hashed_blocks = blocks.selectExpr(
        *keys,
        "block",
        "if(short, xxhash64(piece), NULL) AS own_hash",
        f"""transform(array_repeat(piece, length(piece) - {s - 1}),
                      (held, at) -> crc32(substring(held, at + 1, {s}))) AS ranks""",
    )
    # Only short texts can have no syncmer.
    has_no_syncmer = f"""own_hash IS NOT NULL AND size(filter(ranks, (rank, at) ->
        at < size(ranks) - {last_offset}
        AND least(rank, ranks[at + {last_offset}]) = array_min(slice(ranks, at + 1, {last_offset + 1})))) = 0"""
    hashed_blocks = hashed_blocks.withColumn(
        "own_hash", F.when(F.expr(has_no_syncmer), F.col("own_hash"))
    )
    kmers = hashed_blocks.select(
        "*", F.posexplode_outer("ranks").alias("at", "first_rank")
    )

    def get_smer_hash(offset: int) -> Column:
        return F.get("ranks", F.col("at") + offset)

    min_end_hash = F.least("first_rank", get_smer_hash(last_offset))
    is_closed_syncmer = (
        (F.col("at") < F.size("ranks") - last_offset)
        & (
            min_end_hash
            <= F.least(
                "first_rank",
                *map(get_smer_hash, range(1, min(PROBES, last_offset) + 1)),
            )
        )
        & (
            min_end_hash
            == F.array_min(F.slice("ranks", F.col("at") + 1, last_offset + 1))
        )
    )
    anchor = F.xxhash64(*map(get_smer_hash, [*range(0, last_offset, s), last_offset]))
    return kmers.filter(
        F.expr("own_hash IS NOT NULL AND coalesce(at, 0) = 0") | is_closed_syncmer
    ).select(
        *keys,
        F.expr(f"block * {BLOCK_SIZE} + coalesce(at, 0) AS position"),
        F.coalesce("own_hash", anchor).alias("anchor"),
    )


def _key_aliases(keys: Sequence[str]) -> list[str]:
    """Return aliases for the key columns that cannot collide with intermediate columns."""
    return [f"key{i}" for i in range(len(keys))]


def _restore_key_names(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    result_columns = df.columns[len(keys) :]
    if conflicts := sorted({key.lower() for key in keys} & set(result_columns)):
        raise ValueError(
            f"The result has a column {conflicts[0]}, so a key can't be called that."
        )
    return df.toDF(*keys, *result_columns)


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(ordered, lambda item, i: ~item.eqNullSafe(F.get(ordered, i - 1)))
