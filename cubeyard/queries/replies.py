"""Queries that ingest saved API replies, merge them into the store and plan further downloads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cubeyard.jobs import downloads
from cubeyard.jobs.cubes import cell_table, store_cells
from cubeyard.jobs.reconciliation import reconcile
from cubeyard.operators import harvest, replies, statements
from cubeyard.plans.staging import new_staging_path
from cubeyard.queries.shapes import addressed_as_stored
from cubeyard.sources.files import read_table
from cubeyard.store import Store


def reply_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all fields of successful replies, with header labels and parsed numeric values."""
    output_dir = output_dir or new_staging_path(spark, "replies")
    return downloads.ingest_replies(_read_saved_replies(spark, data_dir), output_dir)


def reply_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful replies into records with all fields, the cube ID and the fetch time."""
    return replies.parse_full_records(_read_deduplicated_replies(spark, data_dir))


def reply_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reply as successful or as one of five failure types."""
    return harvest.reply_statuses(
        _read_saved_replies(spark, data_dir), "status", "n_records", "missing_table"
    )


def header_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records as one wide table, with short keys as column names and a numeric value."""
    return replies.build_keyed_table(_read_deduplicated_replies(spark, data_dir))


def header_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one wide table per cube, with header labels as column names, and list the columns."""
    output_dir = output_dir or new_staging_path(spark, "replies")
    return downloads.write_wide_tables(_read_saved_replies(spark, data_dir), output_dir)


def value_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cube's numeric values and the placeholders that are parsed as null."""
    return replies.count_value_kinds(_read_deduplicated_replies(spark, data_dir))


def reply_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distinct record schemas (key sets) in each cube's replies."""
    return replies.summarize_record_schemas(_read_deduplicated_replies(spark, data_dir))


def reply_names_to_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up period and variable codes for records that were saved with names only."""
    store = Store.open(spark, data_dir)
    return replies.recover_codes(
        _read_deduplicated_replies(spark, data_dir), store.periods, store.variables
    )


def replies_to_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble cubes from overlapping downloads, keeping the latest value of each cell."""
    output_dir = output_dir or new_staging_path(spark, "downloads")
    return downloads.assemble_cells(
        _read_saved_replies(spark, data_dir),
        output_dir,
        _get_store_width(spark, data_dir),
    )


def many_axis_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble downloads into sliceable cubes with any number of classifications."""
    catalog = read_table(spark, data_dir, "cube_catalog")
    output_dir = output_dir or new_staging_path(spark, "downloads")
    return downloads.assemble_cubes(
        _read_saved_replies(spark, data_dir), catalog, output_dir
    )


def cell_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the revision history of each downloaded cell's value."""
    output_dir = output_dir or new_staging_path(spark, "downloads")
    return downloads.record_revisions(
        _read_saved_replies(spark, data_dir),
        output_dir,
        _get_store_width(spark, data_dir),
    )


def cells_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded cells as of 1 March 2025, to reproduce an analysis from that date."""
    as_of = datetime(2025, 3, 1)
    return statements.values_as_of(
        _read_saved_replies(spark, data_dir), as_of, _get_store_width(spark, data_dir)
    )


@addressed_as_stored
def cells_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the downloads into a copy of the stored cells, never overwriting a newer value."""
    store = Store.open(spark, data_dir)
    output_dir = output_dir or new_staging_path(spark, "store")
    target_table = cell_table(spark, output_dir)
    if not target_table.exists():
        store_cells(store.cells, output_dir)
    return downloads.upsert_cells(
        target_table, _read_saved_replies(spark, data_dir), store.catalog, output_dir
    )


def units_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert territorial units from the replies, inserting new units and updating names."""
    units = read_table(spark, data_dir, "geo_units")
    output_dir = output_dir or new_staging_path(spark, "territories")
    return downloads.upsert_units(
        units, _read_saved_replies(spark, data_dir), output_dir
    ).drop("parents")


def refetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request paths whose downloads are still failing."""
    return harvest.failing_paths(_read_saved_replies(spark, data_dir))


def download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch territorial units to re-download every cube within the service's size limit."""
    return harvest.plan_downloads(Store.open(spark, data_dir).cells)


def download_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build request paths for the planned batches and report stored cells that no path can fetch."""
    return harvest.plan_paths(Store.open(spark, data_dir))


def store_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each reply's cells with the local store's result for the same request path."""
    output_dir = output_dir or new_staging_path(spark, "reconciliation")
    return reconcile(
        _read_saved_replies(spark, data_dir), Store.open(spark, data_dir), output_dir
    )


def _read_saved_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_replies")


def _get_store_width(spark: SparkSession, data_dir: str) -> int:
    return Store.open(spark, data_dir).width


def _read_deduplicated_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.deduplicate_replies(_read_saved_replies(spark, data_dir))
