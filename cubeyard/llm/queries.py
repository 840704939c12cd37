"""Predefined report queries for the corpus operators, each taking a session and a data directory.

Each query runs one operator on the full ``documents`` table and reduces large outputs to digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeyard.llm import (
    blocklist,
    decontamination,
    grading,
    language_model,
    packing,
    pieces,
    pii,
    quality_rules,
    ranked_search,
    repeats,
    simhash,
    token_alignment,
)
from cubeyard.llm.pii_spans import RULE_KINDS
from cubeyard.plans.sizing import repartition_if_small


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores if it is too small to be split."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return packing.pack_documents(read_table(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end.

    Also returns per-kind counts and a digest, both covering only the rule-based matches.
    """
    docs = read_table(spark, data_dir).select("doc_id", "text")
    pii_df = pii.detect_pii(docs, pii.fit_on_synthetic_examples(docs))

    def format_spans(spans_col: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    return pii_df.withColumn("proven", F.expr("filter(spans, s -> s.by_rule)")).select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(proven, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans("proven"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and its parity and round-trip check results."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return pieces.encode_documents(docs).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality ledger with the results of the basic and standard policies.

    If the directory has a ``labels`` table, it is used to extend the abuse rule's blocklist.
    """
    docs = read_table(spark, data_dir)
    blocked_words = blocklist.build_blocklist(docs, f"{data_dir}/labels.parquet")
    ledger = quality_rules.build_quality_ledger(docs, blocked_words)
    return quality_rules.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASIC.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document as repeats of 400+ bytes, and the remaining text.

    The digest covers the remaining bytes. In ``kept_text``, partial characters left by a removal
    become U+FFFD. ``n_passages`` counts repeated passages of over 50 words, which can be as short
    as 200 bytes, and ``text`` is the document with those passages removed as well.
    """
    return repeats.remove_repeats_and_passages(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "make_valid_utf8(string(kept)) AS kept_text",
        "bigint(size(passages)) AS n_passages",
        "text",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return language_model.score_documents(
        read_table(spark, data_dir), is_training
    ).scores


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and keep flag, from a model trained on ``labels``."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    ratings = labels_to_grades(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return grading.grade_documents(
        docs, grading.fit_grader(docs, ratings, n_grades=3)
    ).drop("text")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each ``benchmark`` item."""
    items = read_table(spark, data_dir, "benchmark")
    return ranked_search.retrieve_top_documents(read_table(spark, data_dir), items)


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token alignment between two tokenizers, with link frequencies."""
    return token_alignment.align_tokenizers(read_table(spark, data_dir)).documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap ``benchmark`` items and hash the matched ids."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    leaks_df = decontamination.find_leaks(
        docs, read_table(spark, data_dir, "benchmark")
    )
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return leaks_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the two label flags to a grade: 0 toxic, 1 non-toxic low quality, 2 clean, else null."""
    grade_expr = "CASE toxic WHEN 1 THEN 0 WHEN 0 THEN 1 + quality END"
    return labels.selectExpr("doc_id", f"{grade_expr} AS grade")
