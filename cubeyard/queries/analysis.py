"""Analytical queries on cubes: time series, comparisons, audits, imputation and weighting."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeyard.model import CITY_LEVEL, METRO_REGION_LEVEL
from cubeyard.operators import microdata, regional, series, totals
from cubeyard.operators.calibration import compute_raked_weights
from cubeyard.operators.clustering import cluster_profiles, build_unit_profiles
from cubeyard.operators.forecasting import forecast_series
from cubeyard.operators.imputation import impute_with_holdout
from cubeyard.operators.recovery import recover_cells
from cubeyard.operators.selectors import select_additive_variables
from cubeyard.queries.shapes import addressed_as_stored
from cubeyard.store import Store

# Filters that select the reference data used by these analyses.
_SPENDING_FILTER = "table_id = 101 AND variable_code = '1'"
_PRICE_CHANGES_FILTER = "variable_code = '2'"
_NATIONAL_PRICE_CHANGES_FILTER = f"""table_id = 101 AND {_PRICE_CHANGES_FILTER} AND geo_level = 'n1'
    AND geo_code = '1' AND cat1 = '0' AND cat2 IS NULL AND cat3 IS NULL"""
_RESIDENTS_TABLE_ID = 102
_RESIDENTS_FILTER = f"""table_id = {_RESIDENTS_TABLE_ID} AND variable_code = '3'
    AND cat1 IS NULL AND cat2 IS NULL AND cat3 IS NULL"""
_CITY_CENSUS_FILTER = """table_id = 103 AND variable_code = '3'
    AND period_code = '2022' AND geo_level = 'n6'"""


@addressed_as_stored
def series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-over-period and year-over-year growth for each additive series."""
    store = Store.open(spark, data_dir)
    return series.compute_growth_rates(
        select_additive_variables(store.cells, store.variables)
    )


@addressed_as_stored
def rate_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound monthly price changes over a trailing twelve-month window."""
    return series.compute_twelve_month_rates(
        Store.open(spark, data_dir).cells.filter(_PRICE_CHANGES_FILTER)
    )


@addressed_as_stored
def period_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly series to one row per year and one column per month."""
    return series.pivot_by_month(Store.open(spark, data_dir).cells)


@addressed_as_stored
def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample monthly series to quarters and years for comparison with yearly cubes."""
    store = Store.open(spark, data_dir)
    return series.resample_quarterly_and_yearly(store.cells, store.variables)


@addressed_as_stored
def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive catalog periods in which a series has no value."""
    store = Store.open(spark, data_dir)
    return series.find_gaps(store.cells, store.periods)


@addressed_as_stored
def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each monthly additive series."""
    store = Store.open(spark, data_dir)
    return series.adjust_for_seasonality(
        select_additive_variables(store.cells, store.variables)
    )


@addressed_as_stored
def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast Q4 2024 spending as of September 2024 and return it alongside the actuals."""
    return forecast_series(
        Store.open(spark, data_dir).cells.filter(_SPENDING_FILTER), "202409"
    )


@addressed_as_stored
def per_resident_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each additive value as a rate per 1,000 residents of its territory."""
    store = Store.open(spark, data_dir)
    numerator_cells = store.cells.filter(F.col("table_id") != _RESIDENTS_TABLE_ID)
    return regional.compute_per_thousand_residents(
        select_additive_variables(numerator_cells, store.variables),
        store.cells.filter(_RESIDENTS_FILTER),
    )


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top three cities by value, per cube, period and variable."""
    return regional.get_top_cities(Store.open(spark, data_dir), 3)


def state_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of each additive variable across a state's cities."""
    return regional.compute_gini_by_state(Store.open(spark, data_dir))


@addressed_as_stored
def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up city values to metropolitan regions where a cube does not publish that level."""
    metro_totals = regional.roll_up_cities(
        Store.open(spark, data_dir), METRO_REGION_LEVEL
    )
    return metro_totals.withColumnRenamed("outer_code", "metro_code")


def city_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five clusters by their 2022 demographic profile."""
    census = Store.open(spark, data_dir).cells.filter(_CITY_CENSUS_FILTER)
    profiles = build_unit_profiles(
        census, list(product(("1", "2"), ("1", "2", "3"), ("1", "2")))
    )
    return cluster_profiles(profiles, 5).withColumnRenamed("total", "residents")


@addressed_as_stored
def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detail cell's share of its classification's stored total."""
    return totals.compute_shares(Store.open(spark, data_dir))


@addressed_as_stored
def category_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored totals that do not match the sum of their categories."""
    return totals.audit_category_totals(Store.open(spark, data_dir))


@addressed_as_stored
def territory_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each higher-level territory's values with the sum over its cities."""
    return regional.audit_territory_totals(Store.open(spark, data_dir))


@addressed_as_stored
def missing_cell_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover null cells that can be derived arithmetically from totals and detail cells."""
    return recover_cells(Store.open(spark, data_dir))


@addressed_as_stored
def missing_cell_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unrecoverable null cells, holding out one in 47 known cells for evaluation."""
    has_numeric_codes = F.concat_ws("/", "geo_code", "period_code").rlike(
        r"\A[0-9]{1,18}/[0-9]{1,18}\z"
    )
    remainders = (
        F.col(name).try_cast("bigint") % 47
        for name in ("table_id", "geo_code", "period_code")
    )
    return impute_with_holdout(
        Store.open(spark, data_dir), has_numeric_codes & (sum(remainders) % 47 == 0)
    )


def records_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each survey record with its city's population and amount at December 2024 prices."""
    store = Store.open(spark, data_dir)
    records = microdata.deduplicate_records(
        store.table("survey_records"), "city_code", "observed_on", "amount"
    )
    keyed_records = records.selectExpr(
        "*",
        f"'{CITY_LEVEL}' AS geo_level",
        "city_code AS geo_code",
        "year(observed_on) AS year",
    )
    residents = store.cells.filter(_RESIDENTS_FILTER)
    prices = store.cells.filter(_NATIONAL_PRICE_CHANGES_FILTER)
    enriched = regional.with_residents(keyed_records, residents)
    enriched = microdata.with_real_amount(enriched, prices, "202412")
    return enriched.select("record_id", "residents", "residents_year", "real_amount")


def rake_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake sampling weights to each city's 2022 population margins for c1 and c2."""
    store = Store.open(spark, data_dir)
    margins = store.cells.filter(f"{_CITY_CENSUS_FILTER} AND cat3 = '0'").selectExpr(
        "geo_code AS city_code", "cat1 AS c1", "cat2 AS c2", "cell_value AS target"
    )
    return compute_raked_weights(
        store.table("survey_records"),
        margins.filter("c1 != '0' AND c2 = '0'"),
        margins.filter("c1 = '0' AND c2 != '0'"),
    )
