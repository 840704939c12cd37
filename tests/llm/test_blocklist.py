"""Tests for the learned blocklist. All toxic words and texts are synthetic."""

from pyspark.sql import functions as F

from cubeyard.llm import blocklist, quality_rules
from cubeyard.sources.schemas import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_docs_df,
    make_random_text,
    add_conflicting_columns,
)
from tests.support import data_dir, collect_sorted


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def test_learns_toxic_words_with_same_normalization_as_quality_rule(spark):
    toxic_texts = [
        f'{make_random_text(40, n, 50)} "Zörk-Él!" GLARB, {"rare" * (n < 4)}'
        for n in range(6)
    ]
    texts = [
        *toxic_texts,
        *(make_random_text(40, n, 50) for n in range(6, 40)),
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(make_corpus_df(spark, texts), "toxic", "word")
    edge_case_labels = [(0, 0), (1, 1), (None, 1), (7, None), (999, 1)]
    labels = make_labels_df(
        spark,
        [(doc_id, int(doc_id < 6)) for doc_id in range(len(texts))] + edge_case_labels,
    )
    blocked_words = blocklist.learn_blocked_words(docs, labels)
    assert blocked_words == ["glarb", "zörk-Él"]
    ledger = quality_rules.build_quality_ledger(docs, blocked_words).filter(
        "n_blocked_words > 0"
    )
    assert collect_sorted(ledger, "doc_id", "n_blocked_words") == [
        (doc_id, 2) for doc_id in range(6)
    ]


def test_does_not_limit_word_length_or_blocklist_size(spark):
    words = ["glarb" * 40, *(f"zork{n}" for n in range(6000))]
    docs = make_corpus_df(spark, [" ".join(words)] * 5 + ["harmless"])
    labels = make_labels_df(spark, [(doc_id, int(doc_id < 5)) for doc_id in range(6)])
    assert blocklist.learn_blocked_words(docs, labels) == sorted(words)


def test_heavily_duplicated_toxic_text_does_not_block_benign_words(spark):
    texts = [make_random_text(40, n, 200) for n in range(100)] + [
        f"{make_random_text(40, 100, 200)} glarb"
    ] * 2000
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id >= 100)) for doc_id in range(len(texts))]
    )
    assert blocklist.learn_blocked_words(make_corpus_df(spark, texts), labels) == [
        "glarb"
    ]


def test_learns_nothing_without_labels_or_non_toxic_examples(spark, tmp_path):
    docs = make_corpus_df(spark, ["glarb"] * 9)
    all_toxic_labels = make_labels_df(spark, [(n, 1) for n in range(9)])
    assert blocklist.learn_blocked_words(docs, all_toxic_labels) == []
    assert blocklist.learn_blocked_words(docs, make_labels_df(spark, [])) == []
    assert (
        blocklist.learn_blocked_words(make_docs_df(spark, []), all_toxic_labels) == []
    )
    assert (
        blocklist.build_blocklist(docs, f"{tmp_path}/labels.parquet")
        == blocklist.DEFAULT_BLOCKED_WORDS
    )


def test_held_out_toxic_documents_fail_abuse_rule_in_every_language(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    blocked_words = blocklist.learn_blocked_words(docs, labels.filter(~is_held_out))
    fails_abuse_rule = (
        F.col("failure_bits").bitwiseAND(quality_rules.mask_of(["abuse"])) != 0
    )
    labeled_ledger = quality_rules.build_quality_ledger(docs, blocked_words).join(
        labels.filter(is_held_out), "doc_id"
    )
    by_language = labeled_ledger.join(docs.select("doc_id", "lang"), "doc_id").rollup(
        "toxic", "lang"
    )
    failure_rates = {
        row[:2]: row[2]
        for row in by_language.agg(F.avg(fails_abuse_rule.cast("int"))).collect()
    }
    assert failure_rates[1, None] > 0.85 and failure_rates[0, None] < 0.005
    assert all(rate > 0.5 for (toxic, _), rate in failure_rates.items() if toxic)
