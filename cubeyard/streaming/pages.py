"""Streaming job over incoming description pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.model import PERIOD_KEY
from cubeyard.operators.pages import describing, read_descriptions
from cubeyard.plans.joins import lookup_join
from cubeyard.store import Store
from cubeyard.streaming.sinks import LiveTable, upsert_stream


def track_new_releases(
    pages_df: DataFrame, store: Store, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain ``releases``: periods listed on known cubes' pages but missing from the catalog."""
    descriptions_df = describing(read_descriptions(pages_df))
    page_periods_df = descriptions_df.selectExpr(
        "page_id", "table_id", "fetched_at", "explode_outer(periods) AS period_code"
    ).dropna()
    matched_df = lookup_join(
        page_periods_df, store.catalog.select("table_id"), ["table_id"], "semi"
    )
    releases_df = (
        lookup_join(matched_df, store.periods.select(*PERIOD_KEY), PERIOD_KEY, "anti")
        .dropDuplicates(["page_id", "period_code"])
        .groupBy(*PERIOD_KEY)
        .agg(
            F.expr("min(struct(fetched_at, page_id)) AS earliest"),
            F.count("*").alias("n_pages"),
        )
        .selectExpr(
            *PERIOD_KEY,
            "earliest.fetched_at AS first_seen",
            "earliest.page_id AS first_page_id",
            "n_pages",
        )
    )
    return upsert_stream(releases_df, output_dir, "releases", interval, PERIOD_KEY)
