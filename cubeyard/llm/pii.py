"""Detect and redact PII with rules and a semi-Markov conditional random field (CRF).

Rules match email addresses, IPv4 addresses, card numbers and international phone numbers. The
model covers what they miss: other formats of these, national ids, bank accounts, secrets, names
and street addresses. It processes every word in two stages: ``pii_screen`` filters out words that
are clearly not PII, and the CRF predicts span boundaries and kinds for the rest. Each text is
processed independently, so no shuffle is needed.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cubeyard.llm import pii_spans
from cubeyard.llm.arrays import Texts, chunks
from cubeyard.llm.frames import doc_id, text_or_empty, with_struct_fields
from cubeyard.llm.pii_examples import generate_synthetic_examples
from cubeyard.llm.pii_screen import Words, fit_screen
from cubeyard.llm.pii_spans import KINDS, LatticeBuilder, Span
from cubeyard.llm.semi_crf import SemiCrf

FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
)
EPOCHS = 2
# The screen overfits its training data, so the CRF also trains on words rejected within this margin.
TRAINING_MARGIN = 4.0
PASSAGE_CHARS = 1000
# Every rule match contains one of these characters and never spans a line break.
RULE_PREFILTER_PATTERN = re.compile("[0-9@]")

Finding = tuple[str, int, int, bool]


class SpanModel(NamedTuple):
    """Model parameters: the ``screen`` weights and the CRF's ``weights`` and ``transitions``."""

    screen: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def fit_on_annotations(
    examples_df: DataFrame, max_examples: int = 5000, max_chars: int = 4000
) -> SpanModel:
    """Train on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Training uses at most ``max_examples`` texts of up to ``max_chars``, sampled by hash. Null
    spans are treated as empty. Spans with an unknown kind or no matching candidate are ignored.
    """
    texts_df = examples_df.select(text_or_empty().alias("text"), "spans")
    examples = [
        (
            text,
            [
                Span(span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span
            ],
        )
        for text, spans in _sample_by_hash(
            texts_df.filter(F.length("text") <= max_chars), max_examples
        )
    ]
    return _fit_span_model(examples)


def fit_on_synthetic_examples(
    docs: DataFrame, n_examples: int = 4000, n_passages: int = 400
) -> SpanModel:
    """Train without annotations, using synthetic values inserted between corpus words.

    Words from ``n_passages`` passages provide the context for ``n_examples`` examples. With
    numbers and email addresses removed, the passages also serve as negative examples. Both the
    documents and the passage offset within each are chosen by hash. The input may be empty.
    """
    text_hash = F.xxhash64(text_or_empty())
    start = (
        F.pmod(
            text_hash,
            F.greatest(F.length(text_or_empty()) - PASSAGE_CHARS + 1, F.lit(1)),
        )
        + 1
    )
    passage = F.substring(text_or_empty(), start.cast("int"), PASSAGE_CHARS)
    # Include the id in the hash so that duplicates of one text can't fill the whole sample.
    sample = _sample_by_hash(docs.select(doc_id(), passage.alias("text")), n_passages)
    return _fit_on_passages([row.text for row in sample], n_examples)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or overwrite ``spans`` with the PII in ``text``, sorted by start, then ``KINDS`` order.

    Each finding has a ``kind``, a ``start`` and exclusive ``end`` in code points, and ``by_rule``.
    All rule matches are kept, even where two kinds overlap. Model predictions are added unless
    contained in a rule match. They cover at most 20 tokens and 7 words on a single line, with no
    limit on character length.

    Null or empty text has no findings. Duplicate rows are processed independently, and empty
    input returns an empty DataFrame.
    """
    broadcast_model = _broadcast_model(docs, model)
    finding_type = pa.struct(
        {"kind": pa.string(), "start": "int64", "end": "int64", "by_rule": "bool"}
    )

    @F.arrow_udf(FINDINGS_SCHEMA)
    def detect(texts: pa.Array) -> pa.Array:
        findings_by_row = dict(_iter_findings(texts, SpanModel(*broadcast_model.value)))
        return pa.array(
            [findings_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(finding_type),
        )

    findings_col = detect(F.make_valid_utf8(text_or_empty()))
    return with_struct_fields(docs, F.struct(findings_col.alias("spans")))


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder such as ``[EMAIL]``, merging overlaps.

    Null texts, texts without findings and all other columns are unchanged. Rows are preserved:
    duplicates are redacted independently, and empty input returns an empty DataFrame.
    """
    broadcast_model = _broadcast_model(docs, model)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row, findings in _iter_findings(texts, SpanModel(*broadcast_model.value)):
            redacted_texts[row] = _redact(texts[row].as_py(), findings)
        return pa.array(redacted_texts, pa.string())

    redacted_col = redact(F.make_valid_utf8(text_or_empty()))
    return docs.withColumn(
        "text", F.coalesce(redacted_col, F.col("text").cast("string"))
    )


def _sample_by_hash(df: DataFrame, size: int) -> list[Row]:
    """Sample up to ``size`` rows by hash. The filter keeps each task from sending that many."""
    row_hash = F.xxhash64(*df.columns)
    return (
        df.filter(F.pmod(row_hash, F.lit(max(df.count(), 1))) < 2 * size)
        .orderBy(row_hash)
        .head(size)
    )


def _broadcast_model(docs: DataFrame, model: SpanModel):
    """Broadcast the model. Its size is fixed by the number of slots and kinds, at under 6 MB."""
    return docs.sparkSession.sparkContext.broadcast(tuple(model))


def _fit_on_passages(passages: list[str], n_examples: int) -> SpanModel:
    negative_texts = [
        " ".join(
            word for word in passage.split() if not RULE_PREFILTER_PATTERN.search(word)
        )
        for passage in dict.fromkeys(passages)
    ]
    words = re.findall(r"(?<!\S)[^\W\d_]{2,}(?!\S)", " ".join(negative_texts).lower())
    return _fit_span_model(
        [
            *generate_synthetic_examples(words, n_examples),
            *((text, []) for text in negative_texts),
        ]
    )


def _fit_span_model(examples: Sequence[tuple[str, list[Span]]]) -> SpanModel:
    labels = [
        {
            s[1:]: KINDS.index(s.kind) + 1
            for s in spans
            if s.kind in KINDS and None not in s
        }
        for _, spans in examples
    ]
    words = Words.of(Texts.of(pa.array([text for text, _ in examples], pa.string())))
    word_offsets = list(
        zip(words.text, *words.in_code_points(np.arange(len(words.text))))
    )
    is_pii = np.array(
        [
            any(start < j and i < end for i, j in labels[row])
            for row, start, end in word_offsets
        ],
        bool,
    )
    screen = fit_screen(words, is_pii)
    training_data = []
    lattice_builder = LatticeBuilder()
    for row, regions in words.stretches(
        is_pii | words.suspected(screen, TRAINING_MARGIN)
    ).items():
        for lattice, segments in lattice_builder.of(examples[row][0], regions):
            segment_labels, prev_end = [], 0
            for segment_idx, segment in enumerate(segments):
                if segment in labels[row] and segment[0] >= prev_end:
                    segment_labels.append((segment_idx, labels[row][segment]))
                    prev_end = segment[1]
            training_data.append((lattice, segment_labels))
    crf = SemiCrf.fit(training_data, pii_spans.FEATURE_SLOTS, len(KINDS), EPOCHS)
    return SpanModel(screen, crf.weights, crf.transitions)


def _iter_findings(
    texts: pa.Array, model: SpanModel
) -> Iterator[tuple[int, list[Finding]]]:
    """Yield the row index and findings for each row that contains PII."""
    crf = SemiCrf(model.weights, model.transitions)
    lattice_builder = LatticeBuilder()

    def predict_spans(text: str, regions: Iterable[tuple[int, int]]) -> Iterator[Span]:
        for lattice, segment_offsets in lattice_builder.of(text, regions):
            for segment_idx, label in crf.decode(lattice):
                yield Span(KINDS[label - 1], *segment_offsets[segment_idx])

    for rows, chunk in chunks(texts):
        words = Words.of(chunk)
        regions_by_row = words.stretches(words.suspected(model.screen))
        rule_candidates = pc.indices_nonzero(
            pc.match_substring_regex(texts[rows], RULE_PREFILTER_PATTERN.pattern)
        )
        for row in {*regions_by_row, *rule_candidates.to_pylist()}:
            text = texts[rows.start + row].as_py()
            if findings := _merge_findings(
                _find_rule_based_spans(text),
                predict_spans(text, regions_by_row.get(row, ())),
            ):
                yield rows.start + row, findings


def _find_rule_based_spans(text: str) -> list[Span]:
    spans, offset = [], 0
    for line in text.split("\n"):
        if RULE_PREFILTER_PATTERN.search(line):
            spans += [
                Span(kind, offset + start, offset + end)
                for kind, start, end in pii_spans.find_rule_spans(line)
            ]
        offset += len(line) + 1
    return sorted(spans, key=lambda span: span.start)


def _merge_findings(
    rule_spans: list[Span], model_spans: Iterable[Span]
) -> list[Finding]:
    running_max_end = list(
        accumulate((span.end for span in rule_spans), max, initial=0)
    )
    findings = [(*span, True) for span in rule_spans]
    for span in model_spans:
        if (
            span.end
            > running_max_end[
                bisect_right(
                    rule_spans, span.start, key=lambda rule_span: rule_span.start
                )
            ]
        ):
            findings.append((*span, False))
    return sorted(
        findings, key=lambda finding: (finding[1], KINDS.index(finding[0]), finding[2])
    )


def _redact(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
