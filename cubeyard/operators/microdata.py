"""Deduplicate detail records, assign them to months and adjust their amounts for inflation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.functions.periods import (
    is_monthly,
    month_number,
    month_number_from_date,
    month_number_from_period,
    monthly_code,
)


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``record_id`` and ``columns``, assuming redelivered records are exact copies."""
    return records.select("record_id", *columns).distinct()


def get_monthly_city_records(records: DataFrame) -> DataFrame:
    """Keep the records that have a city and a date, and add their monthly ``period_code``."""
    valid_records = records.filter("city_code IS NOT NULL AND observed_on IS NOT NULL")
    return valid_records.withColumn("period_code", monthly_code("observed_on"))


def with_real_amount(
    records: DataFrame, price_changes: DataFrame, base_period: str
) -> DataFrame:
    """Add ``real_amount``, the amount adjusted forward to ``base_period`` prices.

    ``price_changes`` holds a single series of monthly percent changes. With one row per month, it
    is small enough to broadcast. The result is null if any intervening month's change is missing.
    """
    base_month = month_number_from_period(base_period)
    changes = (
        price_changes.filter(is_monthly() & F.isnotnull("cell_value"))
        .withColumn("months_back", base_month - month_number() + 1)
        .filter("months_back > 0")
    )
    lookback_window = Window.partitionBy("table_id").orderBy("months_back")
    factors = changes.select(
        "months_back",
        F.when(
            F.count("*").over(lookback_window) == F.col("months_back"),
            F.product(F.expr("1 + CAST(cell_value AS double) / 100")).over(
                lookback_window
            ),
        ).alias("price_factor"),
    )
    keyed_records = records.withColumn(
        "months_back", base_month - month_number_from_date("observed_on")
    )
    return keyed_records.join(F.broadcast(factors), "months_back", "left").selectExpr(
        "* EXCEPT (months_back, price_factor)",
        "CAST(amount AS double) * IF(months_back = 0, 1, price_factor) AS real_amount",
    )
