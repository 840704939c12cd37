"""Time series calculations.

A series has one cell per period, so window sizes are bounded by the number of periods, regardless
of cube size. Lookbacks use calendar offsets, so an older cell never stands in for a missing period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.functions.codes import lookup_code, build_code_index
from cubeyard.functions.periods import is_dated, is_monthly, month_number
from cubeyard.model import CELL_KEY, SERIES_KEY, VARIABLE_KEY
from cubeyard.plans.parts import SaltedPartitioner
from cubeyard.plans.sizing import estimate_partition_count

MONTHS = range(1, 13)


def select_dated_values(cells: DataFrame, condition: Column) -> DataFrame:
    """Filter cells and select their key, the period as ``month_no`` and a double ``value``."""
    return cells.filter(condition).select(
        *CELL_KEY,
        month_number().alias("month_no"),
        F.expr("CAST(cell_value AS double) AS value"),
    )


def resample_quarterly_and_yearly(cells: DataFrame, variables: DataFrame) -> DataFrame:
    """Resample monthly series to quarters ('2024Q1') and years, averaging the non-null months.

    ``total_value`` is set only for additive variables with no missing months; gaps are never
    filled. Cells are shuffled once, before aggregation, into partitions sized to fit task memory.
    """
    year = "left(period_code, 4)"
    quarter = f"{year} || 'Q' || (int(right(period_code, 2)) + 2) DIV 3"
    partitioner = SaltedPartitioner(cells, VARIABLE_KEY, [variables])
    monthly = partitioner.deal(cells.filter(is_monthly()), SERIES_KEY)
    resampled = (
        partitioner.join(
            monthly, variables.select(*VARIABLE_KEY, "additive").distinct()
        )
        .withColumn("span_code", F.expr(f"explode(array({quarter}, {year}))"))
        .groupBy(*partitioner.group(SERIES_KEY), "additive", "span_code")
        .agg(
            F.expr("int(count(cell_value)) AS n_months"),
            F.sum("cell_value").alias("total"),
        )
        .withColumn(
            "is_complete", F.expr("n_months = IF(length(span_code) = 4, 12, 3)")
        )
    )
    return resampled.selectExpr(
        *SERIES_KEY,
        "span_code",
        "n_months",
        "is_complete",
        "try_divide(CAST(total AS double), n_months) AS mean_value",
        "IF(is_complete AND additive, total, NULL) AS total_value",
    )


def compute_growth_rates(cells: DataFrame) -> DataFrame:
    """Compute period-over-period and year-over-year percent changes for yearly and monthly cells."""
    dated = select_dated_values(cells, is_dated()).withColumn(
        "yearly", F.length("period_code") == 4
    )
    time_window = Window.partitionBy(*SERIES_KEY, "yearly").orderBy("month_no")
    lag_columns = {
        name: F.max("value").over(time_window.rangeBetween(-months, -months))
        for name, months in (("month_ago_value", 1), ("year_ago_value", 12))
    }
    return (
        dated.withColumns(lag_columns)
        .withColumn(
            "previous_value", F.expr("IF(yearly, year_ago_value, month_ago_value)")
        )
        .selectExpr(
            *CELL_KEY,
            "value AS cell_value",
            "previous_value",
            "year_ago_value",
            "100 * (value - previous_value) / nullif(previous_value, 0) AS growth_pct",
            "100 * (value - year_ago_value) / nullif(year_ago_value, 0) AS yearly_growth_pct",
        )
    )


def compute_twelve_month_rates(changes: DataFrame) -> DataFrame:
    """Compound monthly percent ``changes`` over a rolling 12 months; null if any is missing."""
    rolling_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("month_no").rangeBetween(-11, 0)
    )
    compounded = select_dated_values(changes, is_monthly()).select(
        *CELL_KEY,
        F.count("value").over(rolling_window).cast("int").alias("n_months"),
        F.product(F.expr("1 + value / 100")).over(rolling_window).alias("factor"),
    )
    return compounded.selectExpr(
        *CELL_KEY, "n_months", "IF(n_months = 12, 100 * (factor - 1), NULL) AS rate_12m"
    )


def pivot_by_month(cells: DataFrame) -> DataFrame:
    """Pivot monthly series to one row per series and year, with columns ``m01`` to ``m12``."""
    month_exprs = (
        f"max(IF(month = {month}, value, NULL)) AS m{month:02d}" for month in MONTHS
    )
    return (
        select_dated_values(cells, is_monthly())
        .withColumn("month", F.expr("month_no % 12 + 1"))
        .groupBy(*SERIES_KEY, F.expr("left(period_code, 4) AS panel_year"))
        .agg(F.expr("CAST(count(*) AS int) AS n_stored"), *map(F.expr, month_exprs))
    )


def find_gaps(cells: DataFrame, periods: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive catalog periods in which a series has no value.

    Gaps are derived from the positions of non-null values, so missing cells are never generated.
    ``n_null`` counts the periods in a gap that are stored as null. Cells are shuffled once,
    without their values, and each cube's timeline is joined to the resulting partitions.
    """
    timelines = periods.groupBy("table_id").agg(
        F.expr("sort_array(collect_set(period_code)) AS timeline")
    )
    entries_expr = (
        "transform(timeline, (code, index) -> struct(code AS code, index + 1 AS value))"
    )
    period_indexes = timelines.selectExpr(
        "table_id", f"{entries_expr} AS entries"
    ).selectExpr("table_id", f"{build_code_index('entries')} AS steps")
    partitioner = SaltedPartitioner(cells, ["table_id"], [periods])
    partitioned = partitioner.deal(
        cells.selectExpr(*CELL_KEY, "cell_value IS NOT NULL AS is_known"), SERIES_KEY
    )
    series_window = Window.partitionBy(*partitioner.group(SERIES_KEY)).orderBy(
        F.asc_nulls_first("step")
    )
    positions = partitioner.join(partitioned, period_indexes, "inner").selectExpr(
        *partitioner.group(SERIES_KEY),
        f"{lookup_code('steps', 'period_code')} AS step",
        "IF(is_known, step, NULL) AS known_step",
    )
    # Split each series at every non-null value, and again after its last stored cell.
    boundaries = positions.withColumns(
        {
            "nulls_so_far": F.count("step").over(series_window)
            - F.count("known_step").over(series_window),
            "is_last": F.lead("table_id").over(series_window).isNull(),
        }
    ).filter("known_step IS NOT NULL OR is_last")
    gap_candidates = boundaries.withColumns(
        {
            "previous_step": F.lag("known_step", default=0).over(series_window),
            "new_nulls": F.col("nulls_so_far")
            - F.lag("nulls_so_far", default=0).over(series_window),
        }
    ).filter("is_last OR known_step - previous_step > 1")
    gaps = (
        partitioner.join(gap_candidates, timelines, "inner")
        .withColumn("n_steps", F.array_size("timeline"))
        .selectExpr(
            *SERIES_KEY,
            "timeline",
            """stack(2,
                   previous_step, coalesce(known_step, n_steps + 1), new_nulls,
                   IF(is_last, known_step, NULL), n_steps + 1, 0L) AS (before, after, n_null)""",
        )
        .filter("after - before > 1")
    )
    return gaps.selectExpr(
        *SERIES_KEY,
        "get(timeline, before) AS first_period",
        "get(timeline, after - 2) AS last_period",
        "after - before - 1 AS n_periods",
        "CAST(n_null AS int) AS n_null",
    )


def adjust_for_seasonality(cells: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition to the positive cells of monthly series.

    The trend is the centred 12-month moving average. A month's seasonal factor is its mean ratio
    to the trend, normalized so the twelve factors average 1. Series missing a factor are dropped.
    """
    num_partitions = estimate_partition_count(cells)
    positive_cells = select_dated_values(
        cells, is_monthly() & (F.col("cell_value") > 0)
    )
    partitioned = positive_cells.withColumn(
        "series_hash", F.hash(*SERIES_KEY)
    ).repartition(num_partitions, "series_hash")
    series_window = Window.partitionBy("series_hash", *SERIES_KEY)
    time_window = series_window.orderBy("month_no")
    centred_window = time_window.rangeBetween(-6, 6)
    month_window = Window.partitionBy(
        "series_hash", *SERIES_KEY, F.col("month_no") % 12
    )
    endpoint_sum = F.lag("value", 6).over(time_window) + F.lead("value", 6).over(
        time_window
    )
    trend = (F.sum("value").over(centred_window) - endpoint_sum / 2) / 12
    ratios = partitioned.withColumn(
        "ratio", F.when(F.count("*").over(centred_window) == 13, F.col("value") / trend)
    )
    factors = ratios.withColumns(
        {
            "raw_factor": F.avg("ratio").over(month_window),
            "first_month_no": F.min("month_no").over(month_window),
        }
    )
    first_occurrence_factor = F.expr("IF(month_no = first_month_no, raw_factor, NULL)")
    return (
        factors.withColumns(
            {
                "n_factors": F.count(first_occurrence_factor).over(series_window),
                "seasonal_factor": F.col("raw_factor")
                / F.avg(first_occurrence_factor).over(series_window),
            }
        )
        .filter("n_factors = 12")
        .selectExpr(
            *CELL_KEY, "seasonal_factor", "value / seasonal_factor AS adjusted_value"
        )
    )
