"""Suggest a subject for each cube from the words in its title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.functions.text import fold_case_and_accents
from cubeyard.plans.joins import lookup_join
from cubeyard.plans.staging import stage_to_disk

# Added to each word's document frequency so that a word seen only once is not overweighted.
SMOOTHING = 2
# Votes are scaled to integers so that their sum does not depend on row order.
VOTE_SCALE = 10**9


def suggest_subjects(cubes: DataFrame) -> DataFrame:
    """Add ``suggested_subject`` to rows with a ``table_id``, a ``title`` and a ``known_subject``.

    Word-subject weights are learned from the labeled rows, and each title is classified by a
    weighted vote of its words. Titles with no informative word get the most frequent subject.
    """
    words = F.array_distinct(
        F.regexp_extract_all(fold_case_and_accents("title"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    tokenized = stage_to_disk(cubes.withColumn("words", words), "title-words")
    labeled = tokenized.selectExpr("known_subject AS candidate", "words").dropna()
    subject_counts = labeled.groupBy("candidate").agg(
        F.count("*").alias("n_in_subject")
    )
    title_words = tokenized.select("table_id", F.explode("words").alias("word"))
    predictions = (
        lookup_join(
            title_words,
            _compute_word_votes(labeled, subject_counts),
            ["word"],
            "inner",
            sized_by=tokenized,
        )
        .groupBy("table_id", "candidate")
        .agg(F.sum("vote").alias("score"))
        .groupBy("table_id")
        .agg(F.expr("max(struct(score, candidate)).candidate AS elected"))
    )
    most_frequent_subject = subject_counts.selectExpr(
        "max(struct(n_in_subject, candidate)).candidate"
    ).scalar()
    return (
        tokenized.join(predictions, "table_id", "left")
        .withColumn("suggested_subject", F.coalesce("elected", most_frequent_subject))
        .drop("words", "elected")
    )


def _compute_word_votes(labeled: DataFrame, subject_counts: DataFrame) -> DataFrame:
    """Compute each word-subject ``vote`` from how far their co-occurrence exceeds chance."""
    occurrences = labeled.select("candidate", F.explode("words").alias("word"))
    pair_counts = occurrences.groupBy("word", "candidate").agg(
        F.count("*").alias("n_together")
    )
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n_with_word"))
    expected_count = F.col("n_with_word") * F.try_divide(
        "n_in_subject", F.lit(labeled.count())
    )
    excess = (F.col("n_together") - expected_count) / (F.col("n_with_word") + SMOOTHING)
    counts = lookup_join(
        lookup_join(pair_counts, word_counts, ["word"]), subject_counts, ["candidate"]
    )
    vote = (VOTE_SCALE * excess**2).cast("bigint")
    return counts.filter(excess > 0).select("word", "candidate", vote.alias("vote"))
