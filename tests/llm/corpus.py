"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeyard.sources.schemas import create_literal_df
from tests.support import data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "Ünïcödé ÀB c  d 日本語のテキスト 😀😀 İ\u0085x \x1c\x00 end",
    "it's <|endoftext|> 1,000.5  <s> </s> <0x41>   x\n\n\n y ",
    "a" * 5000,
    "ab " * 700,
]


def make_random_text(n_words: int, seed: int, vocab_size: int = 3000) -> str:
    """Generate a text of random words sampled from a fixed vocabulary."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    return " ".join(
        "".join("etaoinshrd"[int(d)] for d in str(7919 * (n + 2))) for n in word_ids
    )


def make_docs_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def make_corpus_df(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return make_docs_df(spark, list(enumerate(texts)), num_partitions)


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one with a dot in its name, all set to the literal 'mine'."""
    return docs.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})


def load_sample_texts(scale: str = "sf0.001") -> list[str]:
    """Read the text column of the shared sample documents table."""
    return pq.read_table(f"{data_dir(scale)}/documents.parquet")["text"].to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
