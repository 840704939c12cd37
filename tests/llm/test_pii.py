"""Tests for PII detection: rules against reference regexes, and the semi-CRF on held-out examples.

All names, numbers and keys here are synthetic.
"""

import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubeyard.llm import pii, pii_spans
from cubeyard.llm.pii_examples import generate_synthetic_examples
from cubeyard.llm.semi_crf import Lattice, SemiCrf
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
from tests.llm.written_cases import SENTENCES, unmarked
from tests.support import collect_sorted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- (a0é\n",
    "a.b",
    "1.2",
    ".255",
    ".256",
    ".0001",
    "+1 555",
    "0000000",
    "4111" + "1" * 12,
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_on_synthetic_examples(make_corpus_df(spark, load_sample_texts()))


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()][::-1]
        luhn = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert pii_spans.find_rule_spans(text) == reference_spans(text)


def test_decoding_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    starts, ends = np.array([(0, 1), (0, 2), (1, 2), (1, 4), (3, 4), (2, 5)]).T
    lattice = Lattice(5, starts, ends, np.arange(6)[:, None])

    def enumerate_paths(position=0):
        if position == 5:
            return [([], [])]
        paths = [
            ([0, *labels], segments)
            for labels, segments in enumerate_paths(position + 1)
        ]
        for segment in np.flatnonzero(starts == position):
            for labels, segments in enumerate_paths(ends[segment]):
                paths += [
                    ([label, *labels], [(segment, label), *segments])
                    for label in (1, 2)
                ]
        return paths

    def count_features(labels, segments):
        segment_counts = np.zeros((6, 2))
        transition_counts = np.zeros((3, 3))
        np.add.at(transition_counts, ([0, *labels], [*labels, 0]), 1)
        for segment, label in segments:
            segment_counts[segment, label - 1] = 1
        return np.append(segment_counts, transition_counts)

    path_features = np.array([count_features(*path) for path in enumerate_paths()])
    for _ in range(20):
        crf = SemiCrf(rng.normal(size=(6, 2)), rng.normal(size=(3, 3)))
        potentials = np.exp(path_features @ np.append(crf.weights, crf.transitions))
        assert crf.decode(lattice) == enumerate_paths()[potentials.argmax()][1]
        gradient = np.append(*crf.gradient(lattice, enumerate_paths()[7][1]))
        assert gradient == pytest.approx(
            path_features[7] - potentials @ path_features / potentials.sum()
        )


def test_detects_span_boundaries_and_kinds_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(
        make_random_text(500, 1).split(), 600, seed=99
    )
    rows_by_id = collect_by_doc_id(
        pii.detect_pii(make_corpus_df(spark, [text for text, _ in examples]), model)
    )
    predicted = {
        (doc_id, *span[:3]) for doc_id, row in rows_by_id.items() for span in row.spans
    }
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) > 0.95 * max(len(expected), len(predicted))


def test_high_recall_and_precision_on_handwritten_sentences(spark, model):
    cases = list(map(unmarked, SENTENCES))
    rows_by_id = collect_by_doc_id(
        pii.detect_pii(make_corpus_df(spark, [text for text, _ in cases]), model)
    )
    predicted = {
        (doc_id, *span[:3]) for doc_id, row in rows_by_id.items() for span in row.spans
    }
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(cases) for span in spans
    }
    assert len(predicted & expected) >= 0.85 * len(expected)
    assert len(predicted & expected) >= 0.95 * len(predicted)


@pytest.mark.parametrize(
    ("symbols", "length"),
    [(string.ascii_letters, 40), (string.ascii_lowercase, 40), (string.hexdigits, 161)]
    + [(string.ascii_letters + string.digits, length) for length in (160, 161, 5000)],
)
def test_redacts_api_keys_of_any_length_with_or_without_digits(
    spark, model, symbols, length
):
    rng = random.Random(length)
    texts = [
        f"set api_key={''.join(rng.choices(symbols, k=length))} now" for _ in range(50)
    ]
    redacted_df = pii.redact_pii(make_corpus_df(spark, texts), model)
    assert set(collect_sorted(redacted_df, "text")) == {("set api_key=[SECRET] now",)}


def test_redacts_pii_and_preserves_non_pii_numbers(spark, model):
    expected_redactions = {
        "😀 Write to jo.doe@mail.example.org, or call (202) 555-0143.": (
            "😀 Write to [EMAIL], or call [PHONE]."
        ),
        "first\nthe card 1234567890123456 came from 192.0.2.17": (
            "first\nthe card [CARD] came from [IP]"
        ),
        "ask Dr. Alba Quint at 12 Mill Lane today": "ask Dr. [PERSON] at [ADDRESS] today",
        f"use AKIA{'MADEUPXY' * 2} now": "use [SECRET] now",
        "call 555 123 4567 now": "call [PHONE] now",
        "password: correcthorse": "password: [SECRET]",
        "Contact Maria Schmidt": "Contact [PERSON]",
        "id 123-45-6789 and jo [at] example [dot] com": "id [NATIONAL_ID] and [EMAIL]",
        f'set token = "{"9f3c0a7be1" * 4}" here': 'set token = "[SECRET]" here',
    }
    non_pii_texts = [
        "Licensed under the Apache License, Version 2.0.",
        "On 2021-03-04 at 10:30 we sold 1,250 units for $19.99 each, up 12%.",
        "Chapter 12 covers 1914-1918; see page 345 and figure 3.",
    ]
    docs_df = add_conflicting_columns(
        make_corpus_df(
            spark, [*expected_redactions, *non_pii_texts, *EDGE_CASE_TEXTS[:7]]
        ),
        "spans",
    )
    redacted_df = pii.redact_pii(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    texts = [text for _, text in collect_sorted(redacted_df, "doc_id", "text")]
    assert texts == [
        *expected_redactions.values(),
        *non_pii_texts,
        *EDGE_CASE_TEXTS[:7],
    ]


def test_preserves_rule_spans_and_finds_no_spans_in_clean_documents(spark, model):
    texts = load_sample_texts("sf0.01")
    rows_by_id = collect_by_doc_id(
        pii.detect_pii(
            add_conflicting_columns(make_corpus_df(spark, texts), "spans"), model
        )
    )
    for doc_id, text in enumerate(texts):
        assert sorted(
            span[:3] for span in rows_by_id[doc_id].spans if span.by_rule
        ) == sorted(reference_spans(text))
        assert re.search(r"\d\d|@|\d\.\d\.\d", text) or not rows_by_id[doc_id].spans


def test_handles_long_tokens_duplicate_rows_and_empty_input(spark, model):
    long_text = f"{'a' * 500_000} {'7' * 200_000} 1.1.1.{'0' * 5000}1 x@example.org"
    rows = pii.detect_pii(make_docs_df(spark, [(None, long_text)] * 2), model).collect()
    assert [[span.kind for span in row.spans if span.by_rule] for row in rows] == [
        ["ip", "email"]
    ] * 2
    empty_df = make_docs_df(spark, [])
    assert (
        pii.detect_pii(empty_df, pii.fit_on_synthetic_examples(empty_df, 20)).collect()
        == []
    )


def test_fit_on_annotations_learns_new_format(spark):
    rows = [
        (f"badge Q{n}/{n} ok {n}", [("national_id", 6, 14)]) for n in range(100, 160)
    ]
    rows += [(None, None), ("room 12", [None, ("colour", 5, 7), ("ip", None, 3)])]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = pii.fit_on_annotations(create_literal_df(spark, rows, schema))
    redacted_df = pii.redact_pii(make_corpus_df(spark, ["see Q987/654 in 321"]), model)
    assert redacted_df.first().text == "see [NATIONAL_ID] in 321"


def test_fit_on_annotations_learns_ordinary_words_from_context(spark):
    rows = []
    for n in range(200):
        prefix = f"{make_random_text(n % 4 + 1, n)} alias "
        name = make_random_text(1, 1000 + n)
        span = ("person", len(prefix), len(prefix + name))
        rows.append((f"{prefix}{name} {make_random_text(3, 2000 + n)}", [span]))
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = pii.fit_on_annotations(create_literal_df(spark, rows, schema))
    redacted_df = pii.redact_pii(
        make_corpus_df(spark, ["the café alias heron was used"]), model
    )
    assert redacted_df.first().text == "the café alias [PERSON] was used"
