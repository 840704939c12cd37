"""Delimited text exports that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cubeyard.sources.editions import (
    get_latest_edition,
    writer_with_success_marker,
    get_next_edition_path,
)

# RFC 4180 quoting. Leading and trailing whitespace is preserved. Null is written as an empty
# field and '' as a quoted empty field.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, folder: str, separator: str = ",") -> str:
    """Export ``df`` as a new edition that supersedes earlier exports, and return its path.

    Each export has its own subdirectory, so earlier ones stay readable and nothing is deleted.
    Point external readers at the returned path: reading ``folder`` itself yields no rows.
    """
    edition_path = get_next_edition_path(
        df.sparkSession, folder, "whole", as_partition=False
    )
    writer_with_success_marker(df).format("csv").options(
        sep=separator, **_LOSSLESS_CSV_OPTIONS
    ).save(edition_path)
    return edition_path


def read_delimited(
    spark: SparkSession, folder: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read the latest export, applying ``schema`` to its columns by position."""
    # Spark reads its null marker as null even when quoted. With a Unicode noncharacter as
    # the marker, only the unquoted empty field is null.
    reader = spark.read.schema(schema).options(
        sep=separator, multiLine="true", nullValue="\uffff", **_LOSSLESS_CSV_OPTIONS
    )
    return reader.csv(get_latest_edition(spark, folder).folder)
