"""Exact substring deduplication: remove every byte of any long string repeated in the corpus.

A window is ``min_length`` consecutive bytes of one text. The suffix array of a corpus does not fit
on one machine, so windows are sharded in a way that co-locates identical ones:

1. A window's key is its minimizer, the smallest hash of its ``inner``-byte substrings. Identical
   windows have the same key, and adjacent windows usually do too, so each text reduces to a few
   runs of windows.
2. A key that occurs once cannot belong to a repeat. The runs of any other key are routed to the
   shard of one block that contains the key, which keeps the runs of a copied passage together.
3. Each shard finds its identical windows with a Burrows-Wheeler transform (``bwt``). Hashes are
   used only for routing; repeats are determined here, from the actual bytes.
4. A hot key is split across several shards. Each shard forwards one copy of every distinct window
   it saw, and the steps are repeated on those with longer substrings until none remain.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.llm import arrays, bwt
from cubeyard.llm.arrays import Texts, lengths_to_offsets, ranges, run_offsets
from cubeyard.llm.frames import (
    doc_id,
    salted_join,
    temp_column_name,
    materialize,
    text_bytes,
)

# Rows are keyed by id and text hash, so null and duplicate ids are safe.
ROW_KEY = ["doc", "version"]
# Number of consecutive windows in one block of a text; also the maximum run length.
PLACE_WINDOWS = 1024
RUNS_PER_KEY_AND_SHARD = 128
TRANSFORM_BYTES = 1 << 18
HASHED_AT_ONCE = 1 << 15
# Lower bound on the size of fifty words of ordinary prose.
PASSAGE_BYTES = 200
SPANS_SCHEMA = "array<struct<start: long, end: long>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every row.

    A byte is removed if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs at
    another position, in the same text or another. All occurrences are removed. ``spans`` are the
    maximal removed ranges as (start, end) byte offsets. A null text is treated as empty, and a
    duplicate row counts as a repeat of its entire text. Empty input produces no rows. Other columns
    are ignored.
    """
    removal_col = temp_column_name("cut")
    return _with_repeat_removal(
        docs.select("doc_id", "text"), removal_col, min_length
    ).select(*_removal_report_columns(removal_col))


def remove_repeats_and_passages(
    docs: DataFrame,
    min_length: int = 400,
    passage_words: int = 50,
    passage_bytes: int = PASSAGE_BYTES,
) -> DataFrame:
    """Return the ``remove_repeats`` columns, repeated ``passages`` and ``text`` with both removed.

    A long sequence of short words can repeat without reaching ``min_length``. A second search
    therefore finds the maximal ranges covered by repeats of ``passage_bytes``. A range is a passage
    if it overlaps more than ``passage_words`` words, split on ASCII whitespace. All occurrences are
    removed.

    ``text`` also drops partial characters left by a removal, and is empty for a null text.
    Duplicate rows, other columns and empty input are handled as in ``remove_repeats``.
    """
    docs, removal_col = docs.select("doc_id", "text"), temp_column_name("cut")
    # Search for the shorter repeats first: it needs more disk, and the other has not used any yet.
    span_dfs = (
        _find_repeated_spans(docs, length, keep_first=False).withColumn(
            "is_long", F.lit(is_long)
        )
        for length, is_long in ((passage_bytes, False), (min_length, True))
    )

    @F.arrow_udf(
        f"spans {SPANS_SCHEMA}, kept binary, passages {SPANS_SCHEMA}, clean binary"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            _remove_spans_and_passages(t.as_py(), row_spans.as_py(), passage_words)
            for t, row_spans in zip(texts, spans)
        ]
        fields = zip(
            ("spans", "kept", "passages", "clean"), (SPANS_ARROW_TYPE, pa.binary()) * 2
        )
        return pa.array(results, pa.struct(list(fields)))

    return _apply_span_removal(
        docs, reduce(DataFrame.unionByName, span_dfs), remove_spans_udf, removal_col
    ).select(
        *_removal_report_columns(removal_col),
        F.coalesce(f"{removal_col}.passages", F.array()).alias("passages"),
        F.coalesce(f"{removal_col}.clean", text_bytes()).cast("string").alias("text"),
    )


def strip_repeats_from_text(
    docs: DataFrame, min_length: int = 400, keep_first: bool = False
) -> DataFrame:
    """Return ``docs`` with repeats removed from ``text`` and all other columns unchanged.

    With ``keep_first``, the first occurrence by ``doc_id`` (null as 0) and position is preserved,
    so the corpus retains one copy of each passage. Identical rows then count as a single
    occurrence, and all of them are kept.

    Partial characters left by a removal are dropped too. Texts without repeats, including nulls,
    are returned unchanged, as is an empty table.
    """
    removal_col = temp_column_name("cut")
    remaining_text = F.coalesce(
        F.col(removal_col)["kept"].cast("string"), F.col("text").cast("string")
    )
    removal_df = _with_repeat_removal(
        docs, removal_col, min_length, whole_characters=True, keep_first=keep_first
    )
    return removal_df.withColumn("text", remaining_text).drop(removal_col)


def _row_key() -> list[Column]:
    version = F.xxhash64(F.isnull("doc_id"), text_bytes())
    return [F.coalesce(doc_id(), F.lit(0)).alias("doc"), version.alias("version")]


def _removal_report_columns(removal_col: str) -> list[Column]:
    return [
        F.col("doc_id"),
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        F.coalesce(f"{removal_col}.spans", F.array()).alias("spans"),
        F.coalesce(f"{removal_col}.kept", text_bytes()).alias("kept"),
    ]


def _with_repeat_removal(
    docs: DataFrame,
    name: str,
    min_length: int,
    whole_characters: bool = False,
    keep_first: bool = False,
) -> DataFrame:
    """Add struct column ``name`` with ``spans`` and ``kept``, both null if nothing is removed."""

    @F.arrow_udf(f"spans {SPANS_SCHEMA}, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            _remove_spans(t.as_py(), row_spans.as_py(), whole_characters)
            for t, row_spans in zip(texts, spans)
        ]
        return pa.array(
            results, pa.struct([("spans", spans.type), ("kept", pa.binary())])
        )

    return _apply_span_removal(
        docs, _find_repeated_spans(docs, min_length, keep_first), remove_spans_udf, name
    )


def _apply_span_removal(
    docs: DataFrame, spans_df: DataFrame, removal_udf, name: str
) -> DataFrame:
    """Add column ``name`` by applying ``removal_udf`` to each text and its spans.

    For rows without spans, the UDF receives null for both arguments.
    """
    join_key = temp_column_name("row")
    span = F.struct(*(column for column in spans_df.columns if column not in ROW_KEY))
    spans = spans_df.groupBy(F.struct(*ROW_KEY).alias(join_key)).agg(
        F.collect_set(span).alias(name)
    )
    # The spans grow with the corpus, so force a sort-merge join instead of a broadcast.
    keyed_df = docs.withColumn(join_key, F.struct(*_row_key()))
    joined_df = keyed_df.join(spans.hint("merge"), join_key, "left").drop(join_key)
    # Stop a downstream filter on the text from re-evaluating the UDF in a second worker per task.
    nondeterministic_udf = removal_udf.asNondeterministic()
    return joined_df.withColumn(
        name, nondeterministic_udf(F.when(F.isnotnull(name), text_bytes()), name)
    )


def _find_repeated_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Return ``ROW_KEY``, ``start`` and ``end`` of byte ranges covering the repeats (may overlap)."""
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    texts = docs.select(*_row_key(), F.lit(0).cast("long"), text_bytes())
    texts = texts.toDF(*ROW_KEY, "start", "bytes").filter(F.length("bytes") >= length)
    span_dfs, slack = [], min(length // 2, length - 8)
    for seed in count(1):
        runs = texts.mapInArrow(
            partial(
                _compute_keyed_runs, length=length, inner=length - slack, seed=seed
            ),
            "doc long, version long, start long, first int, windows int, key long, recurs boolean",
        )
        shard_results = (
            _extract_regions(
                texts, _assign_shards(materialize(runs, "window-runs")), length
            )
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_find_repeats_in_shards, length=length, keep_first=keep_first),
                "doc long, version long, start long, end long, bytes binary",
            )
        )
        shard_results = materialize(shard_results, "repeats")
        span_dfs.append(shard_results.filter("bytes IS NULL").drop("bytes"))
        texts = shard_results.filter("bytes IS NOT NULL").drop("end")
        slack = slack // 16
        if texts.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)


def _assign_shards(runs: DataFrame) -> DataFrame:
    """Assign a ``shard`` to each run that may contain a repeat, flagging hot keys as ``split``."""
    block_hash = F.xxhash64(*ROW_KEY, F.expr(f"(start + first) div {PLACE_WINDOWS}"))
    duplicate_keys = (
        runs.groupBy("key")
        .agg(
            F.sum(F.expr("if(recurs, 2, 1)")).alias("n_rows"),
            F.min(block_hash).alias("home"),
        )
        .filter("n_rows > 1")
    )
    n_shards = F.ceil(F.col("n_rows") / RUNS_PER_KEY_AND_SHARD)
    return salted_join(
        runs, materialize(duplicate_keys, "shared-keys"), ["key"], block_hash
    ).select(
        *ROW_KEY,
        "start",
        F.struct(
            "first",
            F.expr("first + windows").alias("stop"),
            F.xxhash64("home", n_shards, F.pmod(block_hash, n_shards)).alias("shard"),
            (n_shards > 1).alias("split"),
        ).alias("run"),
    )


def _extract_regions(
    texts: DataFrame, sharded_runs: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of each run from its text, merging adjacent runs in the same shard."""
    runs = sharded_runs.groupBy(*ROW_KEY, "start").agg(
        F.sort_array(F.collect_set("run")).alias("runs")
    )
    region_bounds = runs.selectExpr(
        *ROW_KEY,
        "start",
        """filter(runs, (run, i) -> i = 0
               OR runs[i - 1].stop != run.first OR runs[i - 1].shard != run.shard) AS opening""",
        """filter(runs, (run, i) -> i = size(runs) - 1
               OR runs[i + 1].first != run.stop OR runs[i + 1].shard != run.shard) AS closing""",
    )
    # Binding the text to a lambda variable keeps Spark from copying it for every region.
    return texts.join(region_bounds.hint("merge"), [*ROW_KEY, "start"]).selectExpr(
        *ROW_KEY,
        f"""inline(transform(array(bytes), text -> zip_with(opening, closing, (a, z) -> struct(
                a.shard, a.split, start + a.first AS start,
                substring(text, a.first + 1, z.stop - a.first + {length - 1}) AS bytes)))[0])""",
    )


def _compute_keyed_runs(
    batches: Iterable[pa.RecordBatch], length: int, inner: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share a key.

    ``recurs`` is true if the key's minimizer occurs at more than one position in the run.
    """
    for batch in batches:
        for rows, texts in arrays.chunks(batch["bytes"]):
            starts, keys, minimizer_shifts = _find_key_changes(
                texts, length, inner, seed
            )
            text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
            ends = np.append(starts[1:], len(texts.data))
            ends = np.minimum(ends, texts.bounds[text_idx + 1] - length + 1)
            recurs = np.searchsorted(minimizer_shifts, ends) > np.searchsorted(
                minimizer_shifts, starts, "right"
            )
            n_parts = np.maximum(-((starts - ends) // PLACE_WINDOWS), 0)
            run_idx = np.repeat(np.arange(len(starts)), n_parts)
            part_starts = starts[run_idx] + PLACE_WINDOWS * ranges(0, n_parts)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][rows].take(text_idx[run_idx])
                        for name in (*ROW_KEY, "start")
                    },
                    "first": (part_starts - texts.bounds[text_idx[run_idx]]).astype(
                        np.int32
                    ),
                    "windows": np.minimum(
                        ends[run_idx] - part_starts, PLACE_WINDOWS
                    ).astype(np.int32),
                    "key": arrays.mix64(keys[run_idx]).view(np.int64),
                    "recurs": recurs[run_idx],
                }
            )


def _find_key_changes(
    texts: Texts, length: int, inner: int, seed: int
) -> Iterator[np.ndarray]:
    """Return the run start offsets, their keys and the offsets of minimizer shifts.

    A run starts at each new text or key. At a shift, the key is unchanged but comes from a
    different position.
    """
    results = []
    n_windows = len(texts.data) - length + 1
    for offset in range(0, n_windows, HASHED_AT_ONCE):
        hashes = _inner_hashes(
            texts.data[offset : offset + HASHED_AT_ONCE + length], inner, seed
        )
        keys = _sliding_window_reduce(hashes, 1, length - inner + 1, np.minimum)
        is_start = np.append(offset == 0, keys[1:] != keys[:-1])
        is_start[
            texts.bounds[(texts.bounds > offset) & (texts.bounds < offset + len(keys))]
            - offset
        ] = True
        is_shift = (hashes[: len(keys) - 1] == keys[:-1]) & ~is_start[1:]
        results.append(
            (
                np.flatnonzero(is_start) + offset,
                keys[is_start],
                np.flatnonzero(is_shift) + offset + 1,
            )
        )
    return map(np.concatenate, zip(*results))


def _inner_hashes(data: np.ndarray, inner: int, seed: int) -> np.ndarray:
    multiplier = arrays.mix64(np.array([seed], np.uint64))[0] | 1

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ (left >> 29)) * multiplier + right

    return _sliding_window_reduce(
        arrays.sliding_uint64(data)[: len(data) - 7] * multiplier, 8, inner, combine
    )


def _sliding_window_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_repeats_in_shards(
    batches: Iterable[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Find the repeats in each shard, batching small shards into one transform.

    Batching is safe because any two identical windows are a repeat, regardless of shard.
    """
    for regions in arrays.rebatch_by_group(batches, ["shard"]):
        shard_offsets = run_offsets(regions["shard"].to_numpy())
        shard_sizes = np.diff(
            Texts.of(regions["bytes"].combine_chunks()).bounds[shard_offsets]
        )
        for shards in arrays.slices_by_weight(shard_sizes, TRANSFORM_BYTES):
            shard_regions = regions[
                shard_offsets[shards.start] : shard_offsets[shards.stop]
            ]
            if keep_first:
                shard_regions = _deduplicate_and_sort_regions(shard_regions)
            yield from _find_repeats_in_regions(
                shard_regions.combine_chunks().to_batches()[0], length, keep_first
            )


def _deduplicate_and_sort_regions(regions: pa.Table) -> pa.Table:
    """Deduplicate and sort regions so the earliest occurrence of each window comes first."""
    sorted_regions = regions.sort_by(
        [(name, "ascending") for name in (*ROW_KEY, "start")]
    )
    return sorted_regions.take(
        run_offsets(*(sorted_regions[name].to_numpy() for name in (*ROW_KEY, "start")))[
            :-1
        ]
    )


def _find_repeats_in_regions(
    regions: pa.RecordBatch, length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans with null ``bytes``, then spans for the next round with their bytes."""
    content_ids, distinct_bytes = Texts.of(regions["bytes"]).numbered()
    texts = Texts.of(distinct_bytes)
    _, first_rows, n_copies = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    n_windows = np.diff(texts.bounds) - length + 1
    region_idx = np.repeat(np.arange(texts.size), n_windows)
    positions = ranges(texts.bounds[:-1], n_windows)
    class_ids = bwt.window_equivalence_classes(texts.data, length)[positions]

    def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = run_offsets(region_idx, mask)
        first = offsets[:-1][mask[offsets[:-1]]]
        last = offsets[1:][mask[offsets[:-1]]] - 1
        return region_idx[first], positions[first], positions[last] + length

    def build_span_batch(
        rows: np.ndarray, start: np.ndarray, end: np.ndarray, content: pa.Array
    ):
        shift = regions["start"].to_numpy()[rows] - texts.bounds[content_ids[rows]]
        key_cols = {name: regions[name].take(rows) for name in ROW_KEY}
        return pa.record_batch(
            {**key_cols, "start": start + shift, "end": end + shift, "bytes": content}
        )

    is_repeated = np.bincount(class_ids, n_copies[region_idx])[class_ids] > 1
    if keep_first:
        is_repeated[np.unique(class_ids, return_index=True)[1]] = False
        duplicate_rows = np.flatnonzero(
            first_rows[content_ids] != np.arange(len(content_ids))
        )
        bounds = (
            texts.bounds[content_ids[duplicate_rows]],
            texts.bounds[content_ids[duplicate_rows] + 1],
        )
        yield build_span_batch(
            duplicate_rows, *bounds, pa.nulls(len(duplicate_rows), pa.binary())
        )
    span_regions, start, end = mask_to_spans(is_repeated)
    span_counts = np.bincount(span_regions, minlength=texts.size)
    span_idx = ranges(
        lengths_to_offsets(span_counts)[content_ids], span_counts[content_ids]
    )
    rows = np.repeat(np.arange(len(content_ids)), span_counts[content_ids])
    yield build_span_batch(
        rows, start[span_idx], end[span_idx], pa.nulls(len(rows), pa.binary())
    )

    split_windows = np.flatnonzero(
        regions["split"].to_numpy(zero_copy_only=False)[first_rows][region_idx]
    )
    is_forwarded = np.zeros(len(class_ids), bool)
    is_forwarded[
        split_windows[np.unique(class_ids[split_windows], return_index=True)[1]]
    ] = True
    span_regions, start, end = mask_to_spans(is_forwarded)
    content = Texts(
        texts.data[ranges(start, end - start)], lengths_to_offsets(end - start)
    )
    yield build_span_batch(
        first_rows[span_regions], start, end, content.to_arrow().cast(pa.binary())
    )


def _merge_spans(spans: Iterable[dict]) -> list[dict]:
    merged = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append({"start": span["start"], "end": span["end"]})
    return merged


def _remove_spans_and_passages(
    text: bytes | None, spans: list[dict] | None, passage_words: int
) -> dict:
    """Remove long repeats to produce ``kept``, and passages as well to produce ``clean``."""
    if spans is None:
        return {}
    long_removal = _remove_spans(
        text, [span for span in spans if span["is_long"]], whole_characters=False
    )
    candidates = _merge_spans(span for span in spans if not span["is_long"])
    passages = [
        span
        for span in candidates
        if len(text[span["start"] : span["end"]].split()) > passage_words
    ]
    clean_text = _remove_spans(
        text, long_removal["spans"] + passages, whole_characters=True
    )["kept"]
    return {**long_removal, "passages": passages, "clean": clean_text}


def _remove_spans(
    text: bytes | None, spans: list[dict] | None, whole_characters: bool
) -> dict:
    if spans is None:
        return {"spans": None, "kept": None}
    merged = _merge_spans(spans)
    offsets = [
        0,
        *(offset for span in merged for offset in (span["start"], span["end"])),
        len(text),
    ]
    parts = [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
    if whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return {"spans": merged, "kept": b"".join(parts)}
