"""Cube metadata and search queries over the stored catalog and saved pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeyard.jobs.cubes import withdraw_cubes
from cubeyard.jobs.descriptions import publish_descriptions, refresh_catalog
from cubeyard.jobs.title_index import (
    TitleIndex,
    build_title_index,
    hit_changes,
    refresh_title_index,
)
from cubeyard.model import NATION_LEVEL, STATE_LEVEL
from cubeyard.operators import pages
from cubeyard.operators.catalog import describe_cubes, get_latest_totals
from cubeyard.operators.harvest import withdrawn_tables
from cubeyard.operators.inventory import find_orphan_codes, count_rows_by_cube
from cubeyard.operators.refreshing import latest_descriptions, title_changes
from cubeyard.operators.search import rank_cubes, search_cubes
from cubeyard.operators.subjects import suggest_subjects
from cubeyard.plans.staging import new_staging_path
from cubeyard.sources.files import read_table
from cubeyard.store import Store


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, periods, variables, classifications and levels of each catalogued cube."""
    return describe_cubes(Store.open(spark, data_dir))


def describe_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and publish the five-part cube description from each saved page."""
    store = Store.open(spark, data_dir)
    output_dir = output_dir or new_staging_path(spark, "descriptions")
    return publish_descriptions(store.table("description_pages"), store, output_dir)


def catalog_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the catalog from each cube's latest page and report each variable's change status."""
    store = Store.open(spark, data_dir)
    output_dir = output_dir or new_staging_path(spark, "catalog")
    return refresh_catalog(store.table("description_pages"), store, output_dir)


def catalog_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in stored cells that are missing from the catalog."""
    return find_orphan_codes(Store.open(spark, data_dir))


def meta_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the heading from each description page."""
    return pages.page_headings(_load_descriptions(spark, data_dir))


def meta_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the periods from each description page."""
    return pages.page_periods(_load_descriptions(spark, data_dir))


def meta_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the variables and their decimal places from each description page."""
    return pages.page_variables(_load_descriptions(spark, data_dir))


def meta_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the classifications from each description page."""
    return pages.page_classifications(_load_descriptions(spark, data_dir))


def meta_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each classification's categories from each description page."""
    return pages.page_categories(_load_descriptions(spark, data_dir))


def meta_geo_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the recognized territorial levels from each description page."""
    return pages.page_levels(
        _load_descriptions(spark, data_dir), Store.open(spark, data_dir).levels
    )


def description_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each cube's title, periods and variables between consecutive description pages."""
    return pages.page_changes(_load_descriptions(spark, data_dir))


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cubes that match each distinct saved search."""
    store = Store.open(spark, data_dir)
    return search_cubes(store.catalog, store.table("saved_searches"))


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cubes that match each distinct saved search by relevance."""
    store = Store.open(spark, data_dir)
    return rank_cubes(store.catalog, store.table("saved_searches"))


def search_indexed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ``search_titles`` matches using a persisted index, building it if missing."""
    store = Store.open(spark, data_dir)
    index = _get_or_build_title_index(
        store, output_dir or new_staging_path(spark, "title-index")
    )
    return index.search(store.table("saved_searches"))


def search_index_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the title index and report each saved search's added, removed and retained hits.

    Titles are updated from each cube's latest description page. Cubes that the service most
    recently reported as not found are removed from the index.
    """
    store = Store.open(spark, data_dir)
    index_dir = output_dir or new_staging_path(spark, "title-index")
    previous_index = _get_or_build_title_index(store, index_dir)
    descriptions = latest_descriptions(_load_descriptions(spark, data_dir))
    withdrawn = withdrawn_tables(store.table("saved_replies"))
    refresh_title_index(title_changes(descriptions, withdrawn), index_dir)
    return hit_changes(
        previous_index, TitleIndex.open(spark, index_dir), store.table("saved_searches")
    )


def cubes_withdrawal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete cubes that the service most recently reported as not found, and count remaining rows.

    A single commit to an overlay on ``data_dir`` removes their cells, catalog rows and indexed titles.
    Returns one row per cube that had cells before or has any row in the reopened store.
    """
    base_store = Store.open(spark, data_dir)
    overlay_dir = output_dir or new_staging_path(spark, "store")
    _get_or_build_title_index(base_store, overlay_dir)
    withdraw_cubes(
        spark, withdrawn_tables(base_store.table("saved_replies")), overlay_dir
    )
    store = Store.open(spark, overlay_dir, data_dir)
    return count_rows_by_cube(
        n_cells_before=base_store.cells,
        n_cells=store.cells,
        n_catalog_rows=store.catalog,
        n_periods=store.periods,
        n_variables=store.variables,
        n_categories=store.categories,
        n_indexed_titles=TitleIndex.open(spark, overlay_dir).titles.read(),
    )


def search_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hit titles from each saved search results page."""
    return pages.search_hits(read_table(spark, data_dir, "saved_searches"))


def search_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest national and state totals for each price index cube."""
    store = Store.open(spark, data_dir)
    price_index_cubes = search_cubes(store.catalog, ["indice", "precos"])
    return get_latest_totals(store, price_index_cubes, [NATION_LEVEL, STATE_LEVEL])


def subject_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a subject for each titled cube, holding out one in five labelled cubes for testing."""
    split_sql = """CASE WHEN subject IS NULL THEN 'unlabelled'
                    WHEN table_id % 5 = 0 THEN 'test' ELSE 'train' END"""
    cubes = (
        read_table(spark, data_dir, "cube_catalog")
        .filter("title IS NOT NULL")
        .withColumn("data_split", F.expr(split_sql))
        .withColumn("known_subject", F.expr("IF(data_split = 'train', subject, NULL)"))
        .select("table_id", "title", "data_split", "known_subject")
    )
    return suggest_subjects(cubes).select("table_id", "data_split", "suggested_subject")


def _get_or_build_title_index(store: Store, index_dir: str) -> TitleIndex:
    index = TitleIndex.open(store.spark, index_dir)
    return index if index.exists() else build_title_index(store.catalog, index_dir)


def _load_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.read_descriptions(read_table(spark, data_dir, "description_pages"))
