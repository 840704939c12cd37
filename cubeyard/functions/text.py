"""Helpers for trimming, normalizing and tokenizing text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks from ``text``."""
    return F.btrim(text, F.lit(" \t\r\n"))


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase ``text`` and strip its accents, whether precomposed or combining."""

    # Spark has no built-in Unicode normalization.
    @F.pandas_udf("string")
    def decompose_and_lower(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD").str.lower()

    return F.regexp_replace(decompose_and_lower(text), r"\p{M}+", "")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct space-separated words of ``text``, sorted by code point."""
    return F.sort_array(F.array_distinct(F.array_remove(F.split(text, " "), "")))


def make_labels_unique(labels: list[str]) -> list[str]:
    """Add a numeric suffix to duplicate column labels, comparing case-insensitively like Spark."""
    seen: dict[str, str] = {}
    for label in labels:
        candidate, suffix = label, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{label} ({suffix})"
        seen[candidate.lower()] = candidate
    return list(seen.values())
