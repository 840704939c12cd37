"""Test the ordinal model's held-out accuracy, gradients and parity with a Python reference."""

import math
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from cubeyard.llm import grading, queries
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
from tests.support import data_dir


def make_ratings_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, grade int")


def mix_hash(value: int) -> int:
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_features(text: str) -> list[tuple[int, float]]:
    """Compute a text's hashed features as (slot, value) pairs, one word at a time."""

    def hash_to_slot(value: int, feature_type: int) -> int:
        return mix_hash(8 * value + feature_type) >> 64 - grading.HASH_BITS

    def hash_word(word: bytes) -> int:
        chunks = (word[i : i + 8].rjust(8, b"\0") for i in range(0, len(word), 8))
        chunk_values = (int.from_bytes(chunk, "little") for chunk in chunks)
        return mix_hash(
            len(word)
            + sum(mix_hash(n ^ mix_hash(i)) for i, n in enumerate(chunk_values, 1))
        )

    def encode_word_shape(word: bytes) -> int:
        shape = bytes((word[0], word[(len(word) - 1) // 2], word[-1]))
        for pattern, char_class in (
            (rb"[a-z\x80-\xff]", b"a"),
            (b"[A-Z]", b"A"),
            (b"[0-9]", b"0"),
        ):
            shape = re.sub(pattern, char_class, shape)
        return int.from_bytes(shape)

    words = text.encode().split()
    word_hashes = [
        hash_word(word.lower().strip(string.punctuation.encode())) for word in words
    ]
    bigrams = [
        hash_to_slot(mix_hash(first) + second, 3)
        for first, second in pairwise(word_hashes)
    ]
    shape_counts = Counter(hash_to_slot(encode_word_shape(word), 2) for word in words)
    return [
        *(
            (slot, 1)
            for slot in {hash_to_slot(word_hash, 1) for word_hash in word_hashes}
        ),
        *(
            (slot, grading.SHARE_SCALE * n / len(words))
            for slot, n in shape_counts.items()
        ),
        (hash_to_slot(len(words).bit_length(), 4), 1),
        (
            hash_to_slot(0, 5),
            grading.SHARE_SCALE
            * (len(bigrams) - len(set(bigrams)))
            / (len(bigrams) + 1),
        ),
    ]


def test_grade_report_matches_reference_implementation(spark):
    input_dir = data_dir("sf0.001")
    docs, labels = (
        queries.read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    model = grading.fit_grader(docs, queries.labels_to_grades(labels), 3)
    weights = dict(zip(model.slots.tolist(), model.weights.tolist()))
    actual = collect_by_doc_id(queries.quality_grades(spark, input_dir))
    assert weights and len(actual) == len(load_sample_texts())
    for doc_id, row in collect_by_doc_id(docs).items():
        score = sum(
            weights.get(slot, 0) * value for slot, value in reference_features(row.text)
        )
        prob_above = [
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        ]
        expected = (prob_above[0] - prob_above[1]) + 2 * prob_above[1]
        assert actual[doc_id][1:3] == pytest.approx((expected, prob_above[1]), abs=1e-4)
        assert actual[doc_id].kept == (prob_above[1] >= 0.5)


def test_held_out_grades_follow_label_order(spark):
    docs, labels = (
        queries.read_table(spark, data_dir("sf0.1"), t) for t in ("documents", "labels")
    )
    ratings = queries.labels_to_grades(labels)
    model = grading.fit_grader(docs, ratings.filter("doc_id % 7 > 0"), 3)
    graded_df = grading.grade_documents(
        docs.join(ratings.filter("doc_id % 7 = 0"), "doc_id"), model
    )
    by_grade = graded_df.selectExpr(
        "grade", "expected_grade", "int(kept) AS kept"
    ).groupBy("grade")
    toxic, junk, clean = (
        by_grade.avg("expected_grade", "kept").orderBy("grade").collect()
    )
    assert toxic[1] < 0.3 and 0.7 < junk[1] < 1.3 and clean[1] > 1.9
    assert toxic[2] < 0.05 and junk[2] < 0.05 and clean[2] > 0.98


def test_fits_five_grades_with_shared_weight_vector(spark):
    marker_words = ["alpha", "beta", "gamma", "delta"]
    texts = [
        f"{make_random_text(30, doc_id, 50)} {' '.join(marker_words[: doc_id % 5])}"
        for doc_id in range(300)
    ]
    docs = make_corpus_df(spark, texts)
    model = grading.fit_grader(
        docs, make_ratings_df(spark, [(doc_id, doc_id % 5) for doc_id in range(250)]), 5
    )
    assert (np.diff(model.thresholds) > 0).all()
    actual = collect_by_doc_id(
        grading.grade_documents(docs.filter("doc_id >= 250"), model, min_grade=3)
    )
    assert all(
        round(row.expected_grade) == doc_id % 5 for doc_id, row in actual.items()
    )
    assert all(row.kept == (doc_id % 5 >= 3) for doc_id, row in actual.items())


def test_gradients_match_finite_differences():
    grades = np.array([0, 1, 2, 3, 1])
    point = np.array([0.3, -1, 2, 0.1, 4, -0.5, 0.2, -0.3])

    def loss(params):
        thresholds = np.array(
            [-np.inf, *np.cumsum([params[5], *np.exp(params[6:])]), np.inf]
        )
        lower_cdf, upper_cdf = (
            1 / (1 + np.exp(params[:5] - thresholds[grades + offset]))
            for offset in (0, 1)
        )
        return -np.log(upper_cdf - lower_cdf).sum()

    numerical_grads = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    assert np.concatenate(
        grading._compute_gradients(point[:5], grades, point[5:])
    ) == pytest.approx(numerical_grads)


def test_grades_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (50, make_random_text(200_000, 1)),
    ]
    docs = add_conflicting_columns(make_docs_df(spark, rows), "kept", "grade", "size")
    ratings = make_ratings_df(
        spark, [(0, 0), (0, 0), (4, 2), (4, 1), (None, 1), (5, None), (6, 9), (99, 1)]
    )
    graded_rows = grading.grade_documents(
        docs, grading.fit_grader(docs, ratings, 3)
    ).collect()
    assert len(graded_rows) == len(rows)
    assert all(
        0 <= row.expected_grade <= 2 and row.kept in (True, False)
        for row in graded_rows
    )
    assert len({row.expected_grade for row in graded_rows if not row.text}) == 1


def test_training_sample_is_bounded_and_may_be_empty(spark):
    docs = make_corpus_df(spark, ["good", "bad"])
    ratings = make_ratings_df(spark, [(0, 2), (1, 0)])
    for model in (
        grading.fit_grader(docs, ratings, 3, max_examples=0),
        grading.fit_grader(docs, ratings, 3, max_bytes=2),
        grading.fit_grader(make_docs_df(spark, []), ratings, 3),
    ):
        assert grading.grade_documents(
            docs, model
        ).first().expected_grade == pytest.approx(1)
    assert grading.grade_documents(make_docs_df(spark, []), model).collect() == []
