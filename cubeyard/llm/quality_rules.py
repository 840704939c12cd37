"""Text quality rules, recorded per document as a bitmask of failures.

Texts are scanned once: ``build_quality_ledger`` stores each document's metrics and one bit per
failed rule. Downstream steps need only this ledger. A policy is a pair of bitmasks, so a new
version can be applied, compared with another or ablated rule by rule without rescanning the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.llm.blocklist import DEFAULT_BLOCKED_WORDS
from cubeyard.llm.frames import temp_column_name
from cubeyard.llm.measurements import measure_text

MIN_WORDS = 10
# Failure condition for each rule. A rule's position is its bit index, so append new rules.
RULES = {
    "too_few_words": lambda m: m.n_words < MIN_WORDS,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "shouting": lambda m: 100 * m.n_capitals > 40 * m.n_letters,
    "abuse": lambda m: (m.n_blocked_words >= 2) & (500 * m.n_blocked_words > m.n_words),
    "duplicate_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
    "few_letters": lambda m: 100 * m.n_letters < 60 * m.word_chars,
    "many_digits": lambda m: 100 * m.n_digits > 30 * m.word_chars,
    "exclamations": lambda m: 100 * m.n_exclamations > 20 * m.n_words,
}


def mask_of(rules: Sequence[str]) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"Unknown rules: {sorted(unknown)}.")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerance`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        minor_failures = F.bit_count(failure_bits.bitwiseAND(mask_of(self.minor)))
        return (failure_bits.bitwiseAND(mask_of(self.fatal)) == 0) & (
            minor_failures <= self.tolerance
        )


BASIC = Policy(1, fatal=("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    2,
    fatal=(*BASIC.fatal, "symbols", "shouting", "abuse"),
    minor=(
        "duplicate_lines",
        "odd_word_length",
        "few_letters",
        "many_digits",
        "exclamations",
    ),
    tolerance=1,
)


def build_quality_ledger(
    docs: DataFrame, blocked_words: Sequence[str] = DEFAULT_BLOCKED_WORDS
) -> DataFrame:
    """Return ``doc_id``, text metrics and ``failure_bits`` for every row, including duplicates.

    A null or empty text fails only ``too_few_words``. Empty input produces an empty ledger.
    Other columns are ignored.
    """
    metrics_df = docs.select("doc_id", measure_text(blocked_words).alias("measured"))
    failure_bits = _failure_bits(F.col("measured"))
    return metrics_df.select("doc_id", "measured.*", failure_bits.alias("failure_bits"))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add or overwrite the ``kept`` flag and the ``policy_version`` that produced it."""
    policy_cols = {
        "kept": policy.keeps(F.col("failure_bits")),
        "policy_version": F.lit(policy.version),
    }
    return ledger.withColumns(policy_cols)


def filter_by_policy(
    docs: DataFrame,
    policy: Policy = STANDARD,
    blocked_words: Sequence[str] = DEFAULT_BLOCKED_WORDS,
) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns unchanged. Requires no shuffle."""
    metrics_col = temp_column_name("measured")
    metrics_df = docs.withColumn(metrics_col, measure_text(blocked_words))
    return metrics_df.filter(policy.keeps(_failure_bits(F.col(metrics_col)))).drop(
        metrics_col
    )


def has_enough_words(text: Column) -> Column:
    """Check that a text passes ``too_few_words``, for use after a later step has shortened it."""
    return text.rlike(rf"\A\s*+(?:\S++\s++){{{MIN_WORDS - 1}}}\S")


def compute_rule_ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count, per rule, the documents that fail it, fail only it, or are rejected only due to it.

    ``fails_with`` is the bitmask of all rules that ever fail together with it. The ledger is
    pre-aggregated to a count per bit pattern. An empty ledger produces no rows.
    """
    pattern_counts = ledger.groupBy("failure_bits").count()
    by_rule = pattern_counts.select(
        "*", F.posexplode(F.lit(list(RULES))).alias("bit", "rule")
    )
    other_bits = F.expr("failure_bits & ~shiftleft(1L, bit)")
    fails_rule = other_bits != F.col("failure_bits")

    def count_docs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return by_rule.groupBy("bit", "rule").agg(
        count_docs(fails_rule).alias("n_failed"),
        count_docs(fails_rule & (other_bits == 0)).alias("n_failed_alone"),
        count_docs(
            policy.keeps(other_bits) & ~policy.keeps(F.col("failure_bits"))
        ).alias("n_regained"),
        F.bit_or(F.when(fails_rule, other_bits).otherwise(0)).alias("fails_with"),
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Return the document ``count`` for each combination of ``kept_before`` and ``kept_after``."""
    bits = F.col("failure_bits")
    kept_cols = old.keeps(bits).alias("kept_before"), new.keeps(bits).alias(
        "kept_after"
    )
    return ledger.groupBy(*kept_cols).count()


def _failure_bits(metrics: Column) -> Column:
    bits = (
        fails_rule(metrics).cast("long") * (1 << bit)
        for bit, fails_rule in enumerate(RULES.values())
    )
    return sum(bits, F.lit(0))
