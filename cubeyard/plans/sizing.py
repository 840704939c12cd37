"""Size estimates for broadcast and partitioning decisions."""

from contextlib import closing
from functools import lru_cache
from math import inf

from pyspark.sql import DataFrame, SparkSession

# Below this size, a shuffle takes longer than processing the whole input on one core.
MIN_REPARTITION_BYTES = 128 * 1024
# Above this many files, a count job is faster than reading the footers sequentially.
MAX_FOOTERS = 32
# Approximate ratio of a cell's in-memory row size to its size in Parquet.
CELL_EXPANSION_FACTOR = 32
# Spark's default bypass merge threshold: up to this many partitions, shuffle writes do not buffer
# rows in memory.
BYPASS_MERGE_PARTITIONS = 200
# Logical operators that never output more rows than they receive.
_NON_EXPANDING_NODES = frozenset(
    "Aggregate Filter GlobalLimit LocalLimit Project Repartition RepartitionByExpression Sort Union"
    " Window WindowGroupLimit".split()
)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which uses compressed sizes and ignores filters and explodes."""
    return _size(_get_optimized_plan(rows))


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files and tables of ``rows``, skipping unknown sizes."""
    if rows.isStreaming:
        return 0
    sizes = map(
        _size, _seq_to_list(rows._jdf.queryExecution().analyzed().collectLeaves())
    )
    unknown_size = _get_sql_conf(rows).defaultSizeInBytes()
    return sum(size for size in sizes if size < unknown_size)


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return _get_sql_conf(rows).autoBroadcastJoinThreshold()


def is_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` only filters and projects one table, making it cheap to reread."""
    plan = _get_optimized_plan(rows)
    while plan.nodeName() in ("Filter", "Project"):
        plan = plan.child()
    return plan.children().isEmpty()


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark would automatically broadcast ``rows`` based on its size estimate."""
    return estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether row count times row width is within ``spark.sql.autoBroadcastJoinThreshold``.

    Parquet footers bound the count for free. Where they don't, as after an explode or a join,
    a job counts the rows, and stops at the first one too many.
    """
    if not is_auto_broadcastable(rows):
        return False
    max_rows = _max_broadcast_rows(rows)
    if _estimate_max_rows(rows.sparkSession, _get_optimized_plan(rows)) <= max_rows:
        return True
    return rows.limit(max_rows + 1).count() <= max_rows


def materialize_if_small(rows: DataFrame) -> DataFrame | None:
    """Collect ``rows`` into a local relation of known size, or return None if too large to broadcast."""
    max_rows = _max_broadcast_rows(rows)
    collected = rows.limit(max_rows + 1).toArrow() if max_rows > 0 else None
    if collected is None or collected.num_rows > max_rows:
        return None
    return rows.sparkSession.createDataFrame(collected, rows.schema)


def has_parquet_column(scan: DataFrame, column: str) -> bool:
    """Return whether the files of a Parquet ``scan`` have ``column``. Like Spark, checks one file."""
    files = scan._jdf.inputFiles()
    if not len(files):
        return False
    with _open_parquet_reader(scan.sparkSession, files[0]) as reader:
        return reader.getFileMetaData().getSchema().containsField(column)


def is_too_small_to_split(rows: DataFrame) -> bool:
    """Return whether Spark would split ``rows`` into fewer partitions than there are cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        estimate_size_bytes(rows) < n_cores * _get_sql_conf(rows).filesOpenCostInBytes()
    )


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input too small for Spark to split across all cores, by ``keys`` if given.

    Use this before expensive per-row work. Larger inputs already have enough partitions and are
    returned unchanged, without a shuffle.
    """
    if rows.isStreaming or estimate_size_bytes(rows) < MIN_REPARTITION_BYTES:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores, *keys) if is_too_small_to_split(rows) else rows


def estimate_partition_count(cells: DataFrame) -> int:
    """Estimate the partition count at which ``cells`` meet the advisory partition size in memory.

    Adaptive query execution uses compressed sizes and would assign millions of cells to one task.
    More than 200 partitions are used only as far as ``spark.sql.shuffle.partitions`` allows.
    """
    sql_conf = _get_sql_conf(cells)
    advisory_bytes = cells.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        cells.sparkSession.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
        )
    )
    target_partitions = get_input_bytes(cells) * CELL_EXPANSION_FACTOR // advisory_bytes
    max_partitions = max(
        sql_conf.defaultNumShufflePartitions(), BYPASS_MERGE_PARTITIONS
    )
    return max(
        min(target_partitions, max_partitions),
        cells.sparkSession.sparkContext.defaultParallelism,
    )


def _max_broadcast_rows(rows: DataFrame) -> int:
    row_bytes = 8 + rows._jdf.schema().defaultSize()
    return _get_sql_conf(rows).autoBroadcastJoinThreshold() // row_bytes


def _estimate_max_rows(spark: SparkSession, plan) -> float:
    operator = plan.nodeName()
    if operator in _NON_EXPANDING_NODES:
        return sum(
            _estimate_max_rows(spark, child) for child in _seq_to_list(plan.children())
        )
    if operator == "Join" and plan.joinType().sql() in ("LEFT SEMI", "LEFT ANTI"):
        return _estimate_max_rows(spark, plan.left())
    if operator == "Generate":
        generator_input = plan.generator().children().head()
        if generator_input.nodeName() == "CreateArray":
            return generator_input.children().size() * _estimate_max_rows(
                spark, plan.child()
            )
    if operator == "LogicalRelation" and plan.relation().toString() == "parquet":
        files = plan.relation().inputFiles()
        if len(files) <= MAX_FOOTERS:
            return _count_parquet_rows(spark, tuple(files), _size(plan))
    return plan.maxRows().get() if plan.maxRows().isDefined() else inf


@lru_cache(maxsize=256)
def _count_parquet_rows(
    spark: SparkSession, files: tuple[str, ...], _total_bytes: int
) -> int:
    """Sum the footer row counts. ``_total_bytes`` is in the cache key so rewritten files are reread."""
    total = 0
    for file in files:
        with _open_parquet_reader(spark, file) as reader:
            total += reader.getRecordCount()
    return total


def _open_parquet_reader(spark: SparkSession, file_uri: str) -> closing:
    parquet_package = "org.apache.parquet.hadoop"
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(file_uri)
    )
    input_file = getattr(
        spark._jvm, f"{parquet_package}.util.HadoopInputFile"
    ).fromPath(path, spark._jsc.hadoopConfiguration())
    return closing(
        getattr(spark._jvm, f"{parquet_package}.ParquetFileReader").open(input_file)
    )


def _get_optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()


def _size(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
