"""Declared schemas for all tables. Codes are strings to preserve leading zeros."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ADDRESS_SCHEMA = """
    table_id bigint, geo_level string, geo_code string, period_code string, variable_code string,
    cat1 string, cat2 string, cat3 string, more_cats array<string>"""

SCHEMAS = {
    "geo_levels": "geo_level string, level_name string, level_rank int",
    "geo_units": """
        geo_level string, geo_code string, geo_name string,
        parents array<struct<geo_level: string, geo_code: string>>""",
    "geo_containment": """
        geo_level string, geo_code string, outer_level string, outer_code string, n_links int""",
    "cube_catalog": """
        table_id bigint, title string, subject string, level_codes array<string>,
        classifications array<struct<
            classific_code: string, classific_name: string, total_code: string>>""",
    "cube_periods": "table_id bigint, period_code string, period_name string",
    "cube_variables": """
        table_id bigint, variable_code string, variable_name string,
        default_digits int, max_digits int, in_default boolean, additive boolean""",
    "cube_categories": """
        table_id bigint, classific_code string, category_code string, category_name string""",
    "cube_cells": f"{_ADDRESS_SCHEMA}, cell_value decimal(28,9), updated_at timestamp_ntz",
    "survey_records": """
        record_id bigint, respondent_id bigint, city_code string, observed_on date,
        received_at timestamp_ntz, c1 string, c2 string, amount decimal(14,2), weight double""",
    "slice_requests": """
        request_id bigint, requested_at timestamp_ntz, table_id bigint,
        variable_codes array<string>, period_mode string, period_items array<string>,
        geo array<string>, geo_filter array<struct<level_name: string, codes: array<string>>>,
        classific array<string>, category array<array<string>>,
        with_header boolean, out_format int, digits string, api_path string""",
    "answers": f"""
        request_id bigint, {_ADDRESS_SCHEMA},
        cell_value double, format_code string, with_header boolean""",
    "standing_answers": f"request_id bigint, {_ADDRESS_SCHEMA}, cell_value decimal(29,9)",
    "answer_changes": f"""
        request_id bigint, {_ADDRESS_SCHEMA},
        change_kind string, old_value decimal(29,9), new_value decimal(29,9), refresh_no int""",
    "indexed_titles": "table_id bigint, title string, folded string",
    "token_postings": "token string, table_id bigint",
    "token_pieces": "token string, n_titles bigint, piece string",
    "saved_replies": """
        reply_id bigint, table_id bigint, api_path string, fetched_at timestamp_ntz,
        has_header boolean, body string""",
    "reply_manifest": "file_name string, table_id bigint, has_header boolean",
    "description_pages": "page_id bigint, fetched_at timestamp_ntz, html string",
    "saved_searches": """
        search_id bigint, searched_at timestamp_ntz, terms array<string>, html string""",
}


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    struct_array = pa.array(rows, pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array), spark_schema)
