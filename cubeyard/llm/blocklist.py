"""Blocklist for the abuse rule: default English words plus words learned from labelled texts.

No hand-curated list covers every language in a corpus. When labels are available, the list is
extended with words that occur almost exclusively in toxic documents.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.llm.frames import materialize, text_or_empty
from cubeyard.sources.editions import path_exists

# Common English insults.
DEFAULT_BLOCKED_WORDS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron "
    "pathetic scum stupid trash worthless"
).split()
# A token delimited by ASCII whitespace, excluding leading and trailing ASCII punctuation.
BARE_WORD_PATTERN = r"[^\s\p{Punct}](?:\S*[^\s\p{Punct}])?"


def build_blocklist(docs: DataFrame, labels_path: str) -> list[str]:
    """Return ``DEFAULT_BLOCKED_WORDS`` plus words learned from the labels table, if it exists."""
    spark = docs.sparkSession
    if not path_exists(spark, labels_path):
        return DEFAULT_BLOCKED_WORDS
    return sorted(
        {
            *DEFAULT_BLOCKED_WORDS,
            *learn_blocked_words(docs, spark.read.parquet(labels_path)),
        }
    )


def learn_blocked_words(
    docs: DataFrame,
    labels: DataFrame,
    min_documents: int = 5,
    min_toxic_share: float = 0.9,
    max_harmless_share: float = 0.02,
    max_examples: int = 20_000,
) -> list[str]:
    """Return the words in ``docs`` that predict ``toxic`` (0 or 1) in ``labels``, strongest first.

    A word must occur in at least ``min_documents`` toxic examples, and at least ``min_toxic_share``
    of the examples containing it must be toxic. Together, the words match at most
    ``max_harmless_share`` of the harmless examples, so a heavily duplicated toxic text cannot get
    ordinary words blocked. At most ``max_examples`` labels are sampled by hash; there is no other
    limit on the size of the list.

    Labels with nulls or no matching document are ignored, and conflicting labels resolve to toxic.
    A null text has no words, and duplicate documents are counted once per occurrence. Returns an
    empty list if there are no harmless examples. Other columns are ignored.
    """
    sampled_labels = materialize(
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples),
        "labelled-examples",
    )
    total_harmless = sampled_labels.filter("NOT toxic").count()
    if not total_harmless:
        return []
    n_toxic = F.col("n_toxic")
    n_harmless = F.col("n_harmless")
    candidates = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("toxic", F.explode_outer(_distinct_words()).alias("word"))
        .filter("word IS NOT NULL")
        .groupBy("word")
        .agg(
            F.expr("count_if(toxic) AS n_toxic"),
            F.expr("count_if(NOT toxic) AS n_harmless"),
        )
        .filter(
            (n_toxic >= min_documents)
            & (n_toxic >= min_toxic_share * (n_toxic + n_harmless))
        )
    )
    words = []
    false_positive_budget = max_harmless_share * total_harmless
    ranked = sorted(
        candidates.collect(), key=lambda c: (-c.n_toxic / (c.n_harmless + 1), c.word)
    )
    for candidate in ranked:
        if candidate.n_harmless <= false_positive_budget:
            words.append(candidate.word)
            false_positive_budget -= candidate.n_harmless
    return words


def _distinct_words() -> Column:
    """Return the distinct words of ``text``, trimmed and ASCII-lowercased as in the abuse rule."""

    def lowercase_ascii(word: Column) -> Column:
        is_ascii = F.length(word) == F.octet_length(word)
        translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
        return F.when(is_ascii, F.lower(word)).otherwise(translated)

    words = F.regexp_extract_all(text_or_empty(), F.lit(BARE_WORD_PATTERN), 0)
    return F.array_distinct(F.transform(F.array_distinct(words), lowercase_ascii))
