"""Tests for quality metrics against reference counts, and for policies on hand-built ledgers."""

import re
from collections import Counter

import pytest

from cubeyard.llm import quality_rules as rules
from cubeyard.llm import queries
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
from tests.support import data_dir, get_physical_plan, collect_sorted

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_counts(spark):
    multiline_text = "a\n \na\r\n \n\na\n \n "
    texts = [
        *load_sample_texts(),
        *EDGE_CASE_TEXTS,
        multiline_text,
        "v w x y z",
        "v w x y z",
        make_random_text(200_000, 1, 12),
    ]
    rows_by_id = collect_by_doc_id(
        rules.build_quality_ledger(
            add_conflicting_columns(
                make_corpus_df(spark, texts, 2), "n_words", "measured"
            )
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_counts(text or "")


def test_each_failed_rule_sets_its_failure_bit(spark):
    clean = make_random_text(100, 1)
    # Synthetic low-quality texts, keyed by the rules they should fail.
    cases = {
        (): clean,
        ("too_few_words",): None,
        ("repeated_phrases",): f"{clean} {clean[:200]}",
        ("symbols",): clean.replace(" ", "# ", 11),
        ("shouting",): clean.upper(),
        ("abuse",): f"{clean} Idiot, moron.",
        ("duplicate_lines",): f"menu\n{clean}\nmenu",
        ("exclamations",): clean.replace(" ", "! ", 21),
        ("odd_word_length",): clean.replace(" ", "", 70),
        ("few_letters", "many_digits"): " ".join(map(str, range(1000, 1020))),
    }
    rows_by_id = collect_by_doc_id(
        rules.apply_policy(
            rules.build_quality_ledger(make_corpus_df(spark, list(cases.values())))
        )
    )
    assert [rows_by_id[doc_id].failure_bits for doc_id in range(len(cases))] == list(
        map(rules.mask_of, cases)
    )
    assert [doc_id for doc_id in range(len(cases)) if rows_by_id[doc_id].kept] == [
        0,
        6,
        7,
        8,
    ]


def test_policy_comparison_and_ablation_require_only_failure_bits(spark):
    failures = [
        (),
        ("symbols",),
        ("symbols",),
        ("symbols", "shouting"),
        ("few_letters",),
    ]
    failures.append(("few_letters", "many_digits"))
    ledger_df = create_literal_df(
        spark, [(rules.mask_of(f),) for f in failures], "failure_bits long"
    )
    ablations = {
        row.rule: tuple(row)[2:]
        for row in rules.compute_rule_ablations(ledger_df).collect()
    }
    assert ablations["symbols"] == (3, 2, 2, rules.mask_of(["shouting"]))
    assert ablations["shouting"] == (1, 0, 0, rules.mask_of(["symbols"]))
    assert ablations["few_letters"] == (2, 1, 1, rules.mask_of(["many_digits"]))
    assert ablations["abuse"] == (0, 0, 0, 0)
    comparison_df = rules.compare_policies(ledger_df, rules.BASIC, rules.STANDARD)
    assert collect_sorted(comparison_df) == [(True, False, 4), (True, True, 2)]
    with pytest.raises(ValueError, match="Unknown rules"):
        rules.mask_of(["spelling"])


def test_filter_preserves_columns_and_duplicates_and_evaluates_udf_once(spark):
    rows = [(None, make_random_text(50, 1))] * 2 + [(1, None), (2, "")]
    docs_df = add_conflicting_columns(
        make_docs_df(spark, rows), "kept", "failure_bits", "measured"
    )
    filtered_df = rules.filter_by_policy(docs_df)
    assert (
        collect_sorted(filtered_df) == [(*rows[0], "mine", "mine", "mine", "mine")] * 2
    )
    assert (
        get_physical_plan(rules.filter_by_policy(docs_df)).count(") ArrowEvalPython")
        == 1
    )
    assert (
        rules.compute_rule_ablations(
            rules.build_quality_ledger(make_docs_df(spark, []))
        ).count()
        == 0
    )


def test_rejects_low_quality_and_keeps_clean_labelled_documents(spark):
    labels_df = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").filter(
        "toxic = 0"
    )
    verdicts_df = queries.quality_verdicts(spark, data_dir("sf0.01")).join(
        labels_df, "doc_id"
    )
    keep_rates = dict(
        verdicts_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.95
