"""Forecast many short monthly time series at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.functions.periods import is_monthly, month_number_from_period
from cubeyard.model import CELL_KEY, SERIES_KEY, VARIABLE_KEY
from cubeyard.operators.series import select_dated_values
from cubeyard.plans.joins import lookup_join
from cubeyard.plans.staging import stage_to_disk

# Half-life, in months, of the exponential weights used to fit a series' level.
HALF_LIFE = 9


def forecast_series(
    cells: DataFrame, last_period: str, horizon: int = 3, min_history: int = 12
) -> DataFrame:
    """Forecast the ``horizon`` months after ``last_period``, training only on data up to it.

    Two or three years of history are too few to separate seasonality from noise in one series.
    Seasonality and trend are therefore pooled over all series of a cube's variable, and only the
    level is fitted per series. Stored values for the forecast months are returned as
    ``actual_value``.
    """
    origin = month_number_from_period(last_period)
    observations = (
        select_dated_values(cells, is_monthly() & F.isnotnull("cell_value"))
        .selectExpr(*SERIES_KEY, f"month_no - {origin} AS step", "value")
        .filter(F.col("step") <= horizon)
    )
    seasonality = stage_to_disk(
        _fit_pooled_seasonality(observations.filter("step <= 0")), "pattern"
    )
    weight_sql = f"IF(step <= 0, pow(2, step / {HALF_LIFE}), NULL)"
    level_sql = (
        "try_divide(sum(weight * value * expected), sum(weight * expected * expected))"
    )
    fitted = (
        _with_expected_value(observations, seasonality)
        .withColumn("weight", F.expr(weight_sql))
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("CAST(count(weight) AS int) AS n_history"),
            F.expr(f"coalesce({level_sql}, avg(IF(step <= 0, value, NULL))) AS level"),
            F.array(
                *(
                    F.expr(f"max(IF(step = {step}, value, NULL))")
                    for step in range(1, horizon + 1)
                )
            ).alias("actuals"),
        )
        .filter(F.col("n_history") >= min_history)
    )
    future_steps = fitted.selectExpr(
        "*", "posexplode(actuals) AS (pos, actual_value)"
    ).withColumn("step", F.col("pos") + 1)
    period_sql = f"format_string('%04d%02d', ({origin} + step) DIV 12, ({origin} + step) % 12 + 1)"
    return (
        _with_expected_value(future_steps, seasonality)
        .withColumn("period_code", F.expr(period_sql))
        .selectExpr(
            *CELL_KEY, "n_history", "actual_value", "level * expected AS forecast"
        )
    )


def _fit_pooled_seasonality(history: DataFrame) -> DataFrame:
    """Fit the mean normalized value as ``base + slope * step`` per cube, variable and ``season``."""
    series_scale = F.avg(F.abs("value")).over(Window.partitionBy(*SERIES_KEY))
    step_means = (
        history.withColumn("relative", F.try_divide("value", series_scale))
        .groupBy(*VARIABLE_KEY, "step")
        .agg(F.avg("relative").alias("typical"))
        .withColumn("season", F.pmod("step", 12))
    )
    # Fit the slope within each calendar month so that seasonality does not bias the trend.
    season_stats = step_means.groupBy(*VARIABLE_KEY, "season").agg(
        F.expr("regr_avgx(typical, step) AS mean_step"),
        F.expr("regr_avgy(typical, step) AS mean_typical"),
        F.expr("regr_sxy(typical, step) AS co_variation"),
        F.expr("regr_sxx(typical, step) AS variation"),
    )
    variable_window = Window.partitionBy(*VARIABLE_KEY)
    slope = F.try_divide(
        F.sum("co_variation").over(variable_window),
        F.sum("variation").over(variable_window),
    )
    return season_stats.withColumn("slope", F.zeroifnull(slope)).selectExpr(
        *VARIABLE_KEY, "season", "slope", "mean_typical - slope * mean_step AS base"
    )


def _with_expected_value(df: DataFrame, seasonality: DataFrame) -> DataFrame:
    joined = lookup_join(
        df.withColumn("season", F.pmod("step", 12)),
        seasonality,
        [*VARIABLE_KEY, "season"],
    )
    return joined.selectExpr(
        "* EXCEPT (season, base, slope)", "coalesce(base + slope * step, 1) AS expected"
    )
