"""Streaming jobs over incoming API replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeyard.functions.categories import N_LEADING_CATEGORIES
from cubeyard.operators.harvest import reply_statuses
from cubeyard.operators.many_axes import may_be_overfull, overfull_records
from cubeyard.operators.replies import PROVENANCE_COLUMNS, deduplicate_replies
from cubeyard.operators.statements import (
    latest_figures,
    read_statements,
    series_of,
    statements_and_failures,
)
from cubeyard.streaming.sinks import LiveTable, append_stream, upsert_stream

_QUARANTINE_SCHEMA = """reply_id bigint, table_id bigint, fetched_at timestamp_ntz, outcome string,
    failure struct<api_path: string, status: string, body: string>"""


def ingest_statements(
    replies_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    width: int = N_LEADING_CATEGORIES,
) -> LiveTable:
    """Append each reply's statements, or the failed reply itself, to ``ingested`` exactly once.

    Statements go to the 'stated' partition and quarantined replies to 'failed', so each body is
    parsed once and both are committed atomically. The returned table reads the statements; use
    ``read_failed_replies`` for the quarantine. Cell addresses have ``width`` categories, and
    records with more are also appended to ``overfull_records``.
    """
    outcome = F.expr("IF(failure IS NULL, 'stated', 'failed')")
    parsed_df = statements_and_failures(
        deduplicate_replies(replies_df), width
    ).withColumn("outcome", outcome)
    ingested_table = append_stream(
        parsed_df, output_dir, "ingested", interval, partition_by=["outcome"]
    )
    overflow_df = overfull_records(
        deduplicate_replies(replies_df.filter(may_be_overfull())), width
    )
    overflow_table = append_stream(
        overflow_df, output_dir, "overfull_records", interval
    )
    return LiveTable(
        lambda: ingested_table.read()
        .filter("outcome = 'stated'")
        .drop("outcome", "failure"),
        [*ingested_table.queries, *overflow_table.queries],
    )


def read_failed_replies(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the replies quarantined by ``ingest_statements``, with their status and body."""
    ingested_df = spark.read.schema(_QUARANTINE_SCHEMA).parquet(
        f"{output_dir}/ingested"
    )
    return ingested_df.filter("outcome = 'failed'").select(
        *PROVENANCE_COLUMNS, "failure.*"
    )


def track_latest_figures(
    replies_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    width: int = N_LEADING_CATEGORIES,
) -> LiveTable:
    """Maintain ``latest_figures``: the highest-precedence statement for each series' latest period.

    Taking the maximum is order-independent and idempotent, so the table is the only state needed.
    Records with more than ``width`` categories are also appended to ``overfull_figures``.
    """
    statements_df = read_statements(replies_df, width)
    latest_table = upsert_stream(
        statements_df,
        output_dir,
        "latest_figures",
        interval,
        series_of(statements_df),
        latest_figures,
    )
    overflow_table = append_stream(
        overfull_records(replies_df, width), output_dir, "overfull_figures", interval
    )
    return LiveTable(
        latest_table.read, [*latest_table.queries, *overflow_table.queries]
    )


def track_reply_health(
    replies_df: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain ``reply_health``: reply, failure and record counts per hour of ``fetched_at``."""
    # Avoid date_trunc, which would convert through the session time zone.
    day_start = F.to_date("fetched_at").cast("timestamp_ntz")
    hour_start = day_start + F.make_dt_interval(hours=F.hour("fetched_at"))
    hourly_counts_df = (
        reply_statuses(replies_df, "fetched_at", "status", "n_records")
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("n_replies"),
            F.expr("count_if(status != 'ok') AS n_failed"),
            F.expr("count_if(status = 'server_error') AS n_server_errors"),
            F.expr("coalesce(sum(n_records), 0) AS n_records"),
        )
    )
    return upsert_stream(
        hourly_counts_df, output_dir, "reply_health", interval, ["hour_start"]
    )
