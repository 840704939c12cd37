"""Streaming job over incoming survey records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.model import CITY_LEVEL, STATE_LEVEL
from cubeyard.operators.microdata import get_monthly_city_records
from cubeyard.operators.territory import get_containers_at_level
from cubeyard.plans.joins import lookup_join
from cubeyard.store import Store
from cubeyard.streaming.sinks import LiveTable, upsert_stream


def track_state_totals(
    records_df: DataFrame, store: Store, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain ``state_totals``: record count and total amount per state and observation month."""
    group_keys = ["state_code", "period_code"]
    city_states_df = get_containers_at_level(
        store.containment(CITY_LEVEL), STATE_LEVEL, "state_code"
    ).selectExpr("geo_code AS city_code", "state_code")
    deduplicated_df = (
        get_monthly_city_records(records_df)
        .select("record_id", "city_code", "period_code", "amount", "received_at")
        .dropDuplicates(["record_id"])
    )
    totals_df = (
        lookup_join(deduplicated_df, city_states_df, ["city_code"], "inner")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_records"),
            F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
            F.max("received_at").alias("last_received"),
        )
    )
    return upsert_stream(totals_df, output_dir, "state_totals", interval, group_keys)
