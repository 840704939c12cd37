"""Convert replies to wide tables with columns named by their header labels.

Labels vary by cube, but the underlying keys recur. Records from all cubes are therefore stored in
one table with a column per key, and ``get_wide_columns`` lists each cube's keys and their labels.
Reading a cube, or one of its columns, is then a simple projection.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.functions.numbers import to_number
from cubeyard.functions.text import make_labels_unique
from cubeyard.model import VALUE_LABEL
from cubeyard.operators.replies import (
    DESCRIPTOR_KEYS,
    VALUE_KEY,
    explode_numbered_records,
    record_count,
    with_header,
)

# The most frequent keys get dedicated columns. The rest go in the ``other_fields`` map.
MAX_FIELD_COLUMNS = 64


def build_wide_table(replies: DataFrame) -> DataFrame:
    """Convert one cube's replies to a DataFrame with one column per label and a numeric value."""
    if replies.select("table_id").distinct().count() > 1:
        raise ValueError("A wide table holds one cube; each has columns of its own.")
    columns = get_wide_columns(replies)
    field_columns = map_field_columns(columns)
    return apply_column_labels(
        build_wide_records(replies, field_columns),
        with_stored_names(columns, field_columns),
    )


def map_field_columns(columns: DataFrame) -> dict[str, str]:
    """Map frequent ``get_wide_columns`` keys to numbered columns; keys may differ only by case."""
    non_value_columns = columns.filter(F.col("field_key") != VALUE_KEY)
    key_counts = non_value_columns.groupBy("field_key").agg(
        F.sum("n_rows").alias("n_rows")
    )
    top_keys = key_counts.orderBy(F.desc("n_rows"), "field_key").head(MAX_FIELD_COLUMNS)
    return {row.field_key: f"field_{number}" for number, row in enumerate(top_keys, 1)}


def with_stored_names(
    columns: DataFrame, field_columns: Mapping[str, str]
) -> DataFrame:
    """Add ``stored_as``: the ``build_wide_records`` column, or null for ``other_fields`` keys."""
    names = {**field_columns, VALUE_KEY: "value"}
    name_by_key = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
    return columns.withColumn("stored_as", name_by_key[F.col("field_key")])


def build_wide_records(
    replies: DataFrame, field_columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per record with ``field_columns``, ``other_fields`` and numeric ``value``."""
    other_keys = F.array_except(
        "keys", F.lit(list(field_columns)).cast("array<string>")
    )
    replies_with_keys = _with_record_keys(replies).withColumn("other_keys", other_keys)
    record = F.col("record")
    value_key = F.col("value_key")
    other_fields_expr = (
        "map_from_arrays(other_keys, transform(other_keys, key -> record[key]))"
    )
    return explode_numbered_records(
        replies_with_keys, "other_keys", "value_key"
    ).select(
        "table_id",
        "reply_id",
        "row_no",
        *(
            F.when(~value_key.eqNullSafe(key), record[key]).alias(field_columns[key])
            for key in field_columns
        ),
        F.expr(
            f"IF(array_size(other_keys) > 0, {other_fields_expr}, NULL) AS other_fields"
        ),
        to_number(record[value_key]).alias("value"),
    )


def get_wide_columns(replies: DataFrame) -> DataFrame:
    """Return each cube's wide table columns in display order, one per key, with row counts.

    Each key gets its most frequent header label, weighted by row count across the cube's replies.
    Unlabeled keys fall back to the key itself, and duplicate labels are suffixed with their key.
    """
    fields_expr = f"""array_append(
        transform(keys, key -> struct(key AS field_key, nullif(header[key], '') AS label)),
        struct('{VALUE_KEY}' AS field_key, '{VALUE_LABEL}' AS label))"""
    top_label_expr = "min(struct(-n_rows, label)) FILTER (WHERE label IS NOT NULL)"
    key_labels = (
        _with_record_keys(replies)
        .withColumn("n_rows", record_count())
        .selectExpr("table_id", "n_rows", f"inline({fields_expr})")
        .groupBy("table_id", "field_key", "label")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy("table_id", "field_key")
        .agg(
            F.expr(f"coalesce(({top_label_expr}).label, field_key) AS label"),
            F.expr("sum(n_rows) AS n"),
        )
        .filter("n > 0")
    )
    key, label = F.col("field_key"), F.col("label")
    is_value = key == VALUE_KEY
    is_duplicate_label = F.count("*").over(Window.partitionBy("table_id", "label")) > 1
    has_collision = ~is_value & (is_duplicate_label | label.isin("reply_id", "row_no"))
    key_order = F.nullifzero(F.array_position(F.lit(list(DESCRIPTOR_KEYS)), key))
    column_order_window = Window.partitionBy("table_id").orderBy(
        is_value, key_order.asc_nulls_last(), key
    )
    return key_labels.select(
        "table_id",
        F.row_number().over(column_order_window).alias("column_no"),
        "field_key",
        F.when(has_collision, F.format_string("%s [%s]", label, key))
        .otherwise(label)
        .alias("column_name"),
        F.when(is_value, "double").otherwise("string").alias("column_type"),
        F.col("n").alias("n_rows"),
    )


def apply_column_labels(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Project one cube's wide records to its labeled columns, after ``reply_id`` and ``row_no``."""
    column_specs = columns.orderBy("column_no").collect()
    fields = (c.stored_as or F.col("other_fields")[c.field_key] for c in column_specs)
    table = records.select("reply_id", "row_no", *fields)
    return table.toDF(
        *make_labels_unique(
            ["reply_id", "row_no", *(c.column_name for c in column_specs)]
        )
    )


def _with_record_keys(replies: DataFrame) -> DataFrame:
    """Add ``value_key`` and the remaining record ``keys`` to parsed replies."""
    value_key_expr = f"""IF(array_contains(all_keys, '{VALUE_KEY}'), '{VALUE_KEY}',
                       get(filter(all_keys, key -> header[key] = '{VALUE_LABEL}'), 0))"""
    return with_header(replies).selectExpr(
        "*",
        "array_distinct(flatten(transform(objects, o -> map_keys(o)))) AS all_keys",
        f"{value_key_expr} AS value_key",
        "array_except(all_keys, array(value_key)) AS keys",
    )
