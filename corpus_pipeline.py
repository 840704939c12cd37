"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output from a Parquet table in the cluster's shared
directory, so losing an executor reruns one task and never an earlier stage. All stages but the
last preserve their input columns, whatever their names, and update ``n_chars`` when they modify
a text. The first stage filters out null texts, and the second removes duplicate rows.
Every stage, and therefore the whole pipeline, returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeyard.llm import blocklist, packing, pii, quality_rules, repeats, simhash
from cubeyard.llm.frames import temp_column_name, materialize
from cubeyard.plans.sizing import repartition_if_small

# Lower bound on the size of fifty words of prose.
REPEATED_PASSAGE_BYTES = 200


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty ones.

    If ``sf_dir`` has a ``labels`` table, it is used to extend the abuse rule's blocklist.
    """
    docs = repartition_if_small(docs)
    blocked_words = blocklist.build_blocklist(docs, f"{sf_dir}/labels.parquet")
    return quality_rules.filter_by_policy(docs, blocked_words=blocked_words)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster; texts without words form one cluster."""
    return simhash.drop_near_duplicates(
        repartition_if_small(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated passages, keeping one occurrence in the document with the lowest id.

    Documents left with too few words to pass the basic quality rules are dropped.
    """
    original_size_col = temp_column_name("size")
    sized_df = repartition_if_small(docs).withColumn(
        original_size_col, F.octet_length("text")
    )
    deduped_df = repeats.strip_repeats_from_text(
        sized_df, REPEATED_PASSAGE_BYTES, keep_first=True
    )
    is_unchanged = F.octet_length("text").eqNullSafe(F.col(original_size_col))
    valid_df = deduped_df.filter(
        is_unchanged | quality_rules.has_enough_words(F.col("text"))
    )
    return _update_char_count(valid_df.drop(original_size_col))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped."""
    return _update_char_count(
        pii.redact_pii(repartition_if_small(docs), pii.fit_on_synthetic_examples(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its segments with their positions in 2,048-token sequences."""
    return packing.pack_documents(repartition_if_small(docs))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
