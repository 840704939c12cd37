"""Batch and streaming readers for input tables, and readers for directories of raw files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubeyard.plans.joins import lookup_join
from cubeyard.plans.staging import stage_to_disk
from cubeyard.sources.editions import resolve_qualified_uri
from cubeyard.sources.listing import Folder
from cubeyard.sources.schemas import SCHEMAS

# By default, Spark ignores late files whose modification time is over a week before the newest one.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up Parquet files as they are added."""
    # A plain path must be a directory. The braces make it a glob, which can also match one file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def read_reply_files(
    spark: SparkSession,
    folder: str,
    table_id: int | None = None,
    has_header: bool = True,
) -> DataFrame:
    """Read a directory with one reply body per file into the ``saved_replies`` schema."""
    metadata_columns = {
        "table_id": F.lit(table_id).cast("bigint"),
        "has_header": F.lit(has_header),
    }
    return files_to_replies(
        read_whole_text_files(spark, folder).withColumns(metadata_columns)
    )


def files_to_replies(files: DataFrame) -> DataFrame:
    """Map ``read_whole_text_files`` output to the ``saved_replies`` schema.

    ``files`` must also have ``table_id`` and ``has_header``. The file name is used as ``api_path``.
    """
    return files.selectExpr(
        "file_id AS reply_id",
        "table_id",
        "file_name AS api_path",
        "saved_at AS fetched_at",
        "has_header",
        "text AS body",
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with the header ``file_name,table_id,has_header``; a faulty line is an error."""
    reader = spark.read.schema(SCHEMAS["reply_manifest"])
    return reader.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory with one description page per file into the ``description_pages`` schema."""
    return read_whole_text_files(spark, folder).selectExpr(
        "file_id AS page_id", "saved_at AS fetched_at", "text AS html"
    )


def read_search_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory with one search result page per file into the ``saved_searches`` schema."""
    return read_whole_text_files(spark, folder).selectExpr(
        "file_id AS search_id",
        "saved_at AS searched_at",
        "CAST(NULL AS array<string>) AS terms",
        "text AS html",
    )


def read_whole_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read UTF-8 files, one row each: ``file_name``, ``file_id``, ``saved_at``, ``text``.

    ``file_name`` is the path relative to ``folder``. ``file_id`` is the file's stem if that is a
    unique number, and otherwise a negative hash of its name. Empty files are included, and names
    that begin with '.' or '_' are skipped.

    Listing and reading run on the executors. If only Spark can open the file system, Spark's own
    listing is used instead, and empty files have a null ``saved_at``.
    """
    if arrow_folder := Folder.at(spark, folder):
        listing = arrow_folder.listing(spark)
        files = arrow_folder.contents(listing)
    else:
        listing, files = _read_files_with_spark(spark, folder)
    numeric_id = F.regexp_extract(
        "file_name", r"\A(0|[1-9][0-9]*)\.[a-z]+\z", 1
    ).try_cast("bigint")
    id_collisions = (
        listing.select("file_name")
        .filter(numeric_id.isNotNull())
        .withColumn(
            "shares_number", F.count("*").over(Window.partitionBy(numeric_id)) > 1
        )
        .filter("shares_number")
    )
    unique_numeric_id = F.when(F.isnull("shares_number"), numeric_id)
    file_id = F.coalesce(unique_numeric_id, F.xxhash64("file_name").bitwiseOR(-(2**63)))
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return lookup_join(files, id_collisions, ["file_name"]).select(
        "file_name", file_id.alias("file_id"), "saved_at", text.alias("text")
    )


def _read_files_with_spark(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return a directory's listing and file contents using Spark's ``binaryFile`` source.

    Spark lists empty files but doesn't read them, so they are added back from the listing.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    (_, root), jvm = resolve_qualified_uri(spark, folder), spark._jvm
    uris = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            files._jdf.inputFiles()
        ),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    listing = stage_to_disk(
        DataFrame(uris.toDF(), spark).select(_relative_file_name(root, "value")),
        "listing",
    )
    non_empty_files = files.select(
        _relative_file_name(root, "_metadata.file_path"),
        F.expr("convert_timezone('UTC', modificationTime)").alias("saved_at"),
        "content",
    )
    skipped_files = listing.join(
        non_empty_files.select("file_name"), "file_name", "anti"
    )
    empty_files = skipped_files.withColumn("content", F.lit(b""))
    return listing, non_empty_files.unionByName(empty_files, allowMissingColumns=True)


def _relative_file_name(root: str, uri_column: str) -> Column:
    encoded_path = F.regexp_replace(uri_column, r"\A[^/:]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(root.rstrip("/")) + 2)).alias("file_name")
