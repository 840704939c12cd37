"""Streaming queries that process all currently available input files.

Rerunning a query with the same ``output_dir`` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from cubeyard.operators.statements import series_of
from cubeyard.plans.staging import new_staging_path
from cubeyard.sources.files import read_table_stream
from cubeyard.store import Store
from cubeyard.streaming.pages import track_new_releases
from cubeyard.streaming.records import track_state_totals
from cubeyard.streaming.replies import (
    ingest_statements,
    track_latest_figures,
    track_reply_health,
)


def stream_reply_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the statements from incoming replies with exactly-once semantics."""
    replies = read_table_stream(spark, data_dir, "saved_replies")
    output_dir = output_dir or new_staging_path(spark, "stream")
    return ingest_statements(
        replies, output_dir, width=Store.open(spark, data_dir).width
    ).finish()


def stream_latest_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest value of each series in the incoming replies."""
    replies = read_table_stream(spark, data_dir, "saved_replies")
    output_dir = output_dir or new_staging_path(spark, "stream")
    store = Store.open(spark, data_dir)
    latest = track_latest_figures(replies, output_dir, width=store.width).finish()
    return latest.select(
        *series_of(latest), "period_code", "cell_value", "fetched_at", "reply_id"
    )


def stream_reply_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly counts of incoming replies and their failures."""
    replies = read_table_stream(spark, data_dir, "saved_replies")
    return track_reply_health(
        replies, output_dir or new_staging_path(spark, "stream")
    ).finish()


def stream_cube_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate incoming detail records into monthly totals per state."""
    records = read_table_stream(spark, data_dir, "survey_records")
    store = Store.open(spark, data_dir)
    return track_state_totals(
        records, store, output_dir or new_staging_path(spark, "stream")
    ).finish()


def stream_new_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the periods listed in incoming description pages but missing from the catalog."""
    pages = read_table_stream(spark, data_dir, "description_pages")
    store = Store.open(spark, data_dir)
    return track_new_releases(
        pages, store, output_dir or new_staging_path(spark, "stream")
    ).finish()
