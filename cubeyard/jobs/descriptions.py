"""Parse saved description pages to publish descriptions and refresh the catalog."""

from pyspark.sql import DataFrame

from cubeyard.jobs.title_index import follow_titles
from cubeyard.operators import refreshing
from cubeyard.operators.pages import describing_nothing, five_parts, read_descriptions
from cubeyard.plans.staging import stage_to_disk
from cubeyard.sources.published import commit, publish_all
from cubeyard.store import Store


def publish_descriptions(pages: DataFrame, store: Store, output_dir: str) -> DataFrame:
    """Publish ``descriptions`` (one row per page that describes a table) and ``rejected_pages``."""
    parsed_df = stage_to_disk(read_descriptions(pages), "descriptions")
    tables = {
        "descriptions": five_parts(parsed_df, store.levels),
        "rejected_pages": describing_nothing(parsed_df),
    }
    return publish_all(output_dir, tables)["descriptions"]


def refresh_catalog(pages: DataFrame, store: Store, output_dir: str) -> DataFrame:
    """Publish the four catalog tables, updated from each cube's latest page, and ``rejected_pages``.

    Returns ``variable_changes``: every variable in the old or new catalog, with its ``merge_action``.
    Use ``Store.open(spark, output_dir, data_dir)`` to open the store with the refreshed catalog.
    If ``output_dir`` has a title index, it is updated with the new titles in the same commit.
    """
    parsed_df = stage_to_disk(read_descriptions(pages), "descriptions")
    latest_df = stage_to_disk(
        refreshing.latest_descriptions(parsed_df), "latest-descriptions"
    )
    changes_df = refreshing.refresh_variables(store.variables, latest_df)
    tables = {
        "variable_changes": changes_df,
        "cube_variables": changes_df.filter("merge_action != 'deleted'").drop(
            "merge_action"
        ),
        "cube_catalog": refreshing.refresh_cubes(store.catalog, latest_df),
        "cube_periods": refreshing.refresh_periods(store.periods, latest_df),
        "cube_categories": refreshing.refresh_categories(store.categories, latest_df),
        "rejected_pages": describing_nothing(parsed_df),
    }
    with commit(store.spark, output_dir) as txn:
        published = txn.replace_all(tables)
        follow_titles(published["cube_catalog"], txn)
    return published["variable_changes"]
