"""Classify saved replies from the publishing service as valid or failed, and flatten the valid ones.

A reply is *valid* if its entire body is a JSON array of objects. Unless ``has_header`` is false,
the first object is a header that labels the keys; the others are the *records*, numbered from
1 as ``row_no``. Fields are matched by key, never by position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeyard.functions.numbers import is_number, to_number
from cubeyard.model import VALUE_LABEL
from cubeyard.plans.joins import lookup_join, split_by_bloom_filter
from cubeyard.plans.sizing import is_too_small_to_split, repartition_if_small

# Record keys: the code (C) and name (N) of the level, the unit (D1), the period (D2),
# the variable (D3) and the first three categories (D4 to D6), followed by the value. Additional
# categories continue from D7.
CODE_KEYS = ("NC", "D1C", "D2C", "D3C", "D4C", "D5C", "D6C")
NAME_KEYS = ("NN", "D1N", "D2N", "D3N", "D4N", "D5N", "D6N")
DESCRIPTOR_KEYS = tuple(
    key for pair in zip(CODE_KEYS, NAME_KEYS, strict=True) for key in pair
)
VALUE_KEY = "V"

PROVENANCE_COLUMNS = ("reply_id", "table_id", "fetched_at")
# Matches the service's error message for an unknown table. Valid JSON never has this prefix.
IS_UNKNOWN_TABLE_SQL = (
    "startswith(body, 'Tabela ') AND split_part(body, ' ', 3) = 'Tabela'"
)

_STRING_MAP_TYPE = "map<string, string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_HEADER_ROW_COUNT_SQL = "IF(has_header IS FALSE, 0, 1)"


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate replies by ``reply_id`` before their bodies are exploded into rows.

    For a large table, the duplicate IDs are first collected into a Bloom filter of bounded size.
    Only matching replies are shuffled: the duplicates, plus false positives as the filter fills.
    """
    if replies.isStreaming or is_too_small_to_split(replies):
        return repartition_if_small(replies, "reply_id").dropDuplicates(["reply_id"])
    duplicate_ids = (
        replies.groupBy("reply_id").count().filter("count > 1").select("reply_id")
    )
    possible_duplicates, unique_replies = split_by_bloom_filter(replies, duplicate_ids)
    return unique_replies.unionByName(possible_duplicates.dropDuplicates(["reply_id"]))


def decode(replies: DataFrame, keys: Sequence[str] | None = ()) -> DataFrame:
    """Add the reply's ``status`` and ``objects``, which holds the ``keys`` and value of each JSON object.

    If ``keys`` is None, the objects are parsed as maps with all their keys. For a failed reply,
    ``objects`` is null and ``status`` identifies the service error.
    """
    status_sql = f"""CASE
        WHEN objects IS NOT NULL THEN 'ok'
        WHEN split_part(body, ' ', 2) = 'P' THEN 'bad_period'
        WHEN {IS_UNKNOWN_TABLE_SQL} THEN 'unknown_table'
        WHEN split_part(body, ' ', 2) = 'V' THEN 'unknown_variable'
        WHEN contains(body, 'Server Error') THEN 'server_error'
        ELSE 'malformed' END"""
    object_type = _STRING_MAP_TYPE if keys is None else _build_record_schema(keys)
    decoded_df = replies.withColumn("objects", _parse_json_array(object_type))
    return decoded_df.withColumn("status", F.expr(status_sql))


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add ``status``, ``n_records`` for valid replies, and ``missing_table`` for unknown-table errors."""
    token_sql = "split_part(body, ' ', 2)"
    missing_table = F.expr(
        f"IF(status = 'unknown_table', left({token_sql}, length({token_sql}) - 1), NULL)"
    )
    classified_df = decode(replies).withColumns(
        {"n_records": record_count(), "missing_table": missing_table}
    )
    return classified_df.drop("objects")


def get_failed_replies(decoded_df: DataFrame) -> DataFrame:
    """Return the failed replies in ``decoded_df``, with their status and body, for quarantine."""
    return decoded_df.filter("status != 'ok'").select(
        *PROVENANCE_COLUMNS, "api_path", "status", "body"
    )


def parse_records(replies: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Parse valid replies into one row per record, with a string column for each of ``keys`` and V."""
    return explode_decoded_records(decode(replies, keys))


def explode_decoded_records(decoded_df: DataFrame) -> DataFrame:
    """Return the same rows as ``parse_records``, for replies already parsed by ``decode``."""
    return explode_numbered_records(decoded_df).selectExpr(
        *PROVENANCE_COLUMNS, "row_no", "record.*"
    )


def with_header(replies: DataFrame) -> DataFrame:
    """Add ``header`` (null if there is none), first parsing ``objects`` as maps if that column is missing."""
    if "objects" not in replies.columns:
        replies = replies.withColumn("objects", _parse_json_array(_STRING_MAP_TYPE))
    return replies.selectExpr(
        "*", "IF(has_header IS FALSE, NULL, get(objects, 0)) AS header"
    )


def parse_full_records(replies: DataFrame) -> DataFrame:
    """Return one row per record, with a string column per standard key and the rest in ``other_fields``."""
    standard_keys = [*DESCRIPTOR_KEYS, VALUE_KEY]
    record = F.col("record")
    other_fields = F.transform(
        F.sort_array(F.array_except(F.map_keys(record), F.lit(standard_keys))),
        lambda key: F.struct(key.alias("field_key"), record[key].alias("field_text")),
    )
    return explode_numbered_records(with_header(replies)).select(
        *PROVENANCE_COLUMNS,
        "row_no",
        *(record[k].alias(k.lower()) for k in standard_keys),
        other_fields.alias("other_fields"),
    )


def explode_numbered_records(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``objects`` into one row per ``record``, with its ``row_no``."""
    return explode_numbered_objects(parsed_df, *passthrough_cols).filter("row_no > 0")


def explode_numbered_objects(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Like ``explode_numbered_records``, but keep headers as row 0 and a null row for replies without objects."""
    # With an inner explode Spark would add a non-empty filter that parses every body again.
    exploded_df = parsed_df.select(
        *PROVENANCE_COLUMNS,
        "has_header",
        *passthrough_cols,
        F.posexplode_outer("objects"),
    )
    return exploded_df.selectExpr(
        *PROVENANCE_COLUMNS,
        f"pos + 1 - {_HEADER_ROW_COUNT_SQL} AS row_no",
        *passthrough_cols,
        "col AS record",
    )


def record_count() -> Column:
    """Return the number of records in a reply's ``objects``, or null for a failed reply."""
    return F.expr(
        f"IF(objects IS NULL, NULL, greatest(array_size(objects) - {_HEADER_ROW_COUNT_SQL}, 0))"
    )


def flatten_fields(replies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record and key, with its ``column_name``, text and, for the value field, number.

    The column name is the header's label, falling back to the key itself.
    """
    extra_cols = [name for name in passthrough_cols if name not in PROVENANCE_COLUMNS]
    keys_df = explode_numbered_records(
        with_header(replies), "header", *extra_cols
    ).withColumn("field_key", F.expr("explode(array_distinct(map_keys(record)))"))
    fields_df = keys_df.selectExpr(
        "reply_id",
        *passthrough_cols,
        "row_no",
        "field_key",
        "coalesce(header[field_key], field_key) AS column_name",
        "record[field_key] AS field_text",
    )
    is_value = F.col("column_name").isin(VALUE_KEY, VALUE_LABEL)
    return fields_df.withColumn(
        "field_number", F.when(is_value, to_number(F.col("field_text")))
    )


def build_keyed_table(replies: DataFrame) -> DataFrame:
    """Return one row per record and one lowercase column per key, regardless of the reply's format."""
    return parse_records(replies, DESCRIPTOR_KEYS).select(
        "reply_id",
        "row_no",
        *(F.col(key).alias(key.lower()) for key in DESCRIPTOR_KEYS),
        to_number(F.col(VALUE_KEY)).alias("v"),
    )


def count_value_kinds(replies: DataFrame) -> DataFrame:
    """Count each cube's values by kind: 'number', 'absent', or each distinct placeholder 'symbol'."""
    raw_value = F.col(VALUE_KEY)
    kind = (
        F.when(raw_value.isNull(), "absent")
        .when(is_number(raw_value), "number")
        .otherwise("symbol")
    )
    values_df = parse_records(replies).select(
        "table_id", kind.alias("value_kind"), raw_value
    )
    number = F.when(F.col("value_kind") == "number", raw_value.try_cast("double"))
    symbol = F.when(F.col("value_kind") == "symbol", F.trim(raw_value))
    return values_df.groupBy("table_id", "value_kind", symbol.alias("symbol")).agg(
        F.count("*").alias("n_records"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    )


def summarize_record_schemas(replies: DataFrame) -> DataFrame:
    """Summarize each cube's distinct record key sets, with counts and first and last seen times."""
    layout = F.expr(
        "array_join(sort_array(array_distinct(map_keys(record))), ',') AS layout"
    )
    counts_per_reply = (
        explode_numbered_records(with_header(replies))
        .groupBy(*PROVENANCE_COLUMNS, layout)
        .count()
    )
    return counts_per_reply.groupBy("table_id", "layout").agg(
        F.sum("count").alias("n_records"),
        F.count("*").alias("n_replies"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def recover_codes(
    replies: DataFrame, periods: DataFrame, variables: DataFrame
) -> DataFrame:
    """Look up the period and variable codes of records that were saved with names only.

    A code is null unless exactly one member of the cube has that name.
    """
    records_df = (
        parse_records(replies, ("D2C", "D2N", "D3C", "D3N"))
        .filter("D2C IS NULL AND D3C IS NULL")
        .selectExpr(
            "reply_id",
            "row_no",
            "table_id",
            "D2N AS period_name",
            "D3N AS variable_name",
        )
    )
    for dimension, dimension_df in (("period", periods), ("variable", variables)):
        join_keys = ["table_id", f"{dimension}_name"]
        codes_by_name = dimension_df.groupBy(*join_keys).agg(
            F.expr(
                f"IF(count(*) = 1, min({dimension}_code), NULL) AS {dimension}_code"
            ),
            F.expr(f"CAST(count(*) AS int) AS n_{dimension}_matches"),
        )
        records_df = (
            lookup_join(records_df, codes_by_name, join_keys)
            .fillna(0, f"n_{dimension}_matches")
            .drop(join_keys[1])
        )
    return records_df


def _build_record_schema(keys: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{key}: string' for key in (*keys, VALUE_KEY))}>"


def _parse_json_array(object_type: str) -> Column:
    """Parse the body as an array of ``object_type``; null unless the entire body is an array of objects.

    ``from_json`` ignores anything after the first JSON value, so the body is wrapped in two
    sentinels and is valid only if both are parsed adjacent to it. ``from_json`` also skips fields
    it cannot parse, and reports that only in an outer object's corrupt record field, ``damaged``.
    """
    body_hash = F.xxhash64("body").cast("string")
    sentinel = F.format_string('[{"V":"%s"}]', body_hash)
    wrapped_json = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        "body",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"items array<array<{object_type}>>, damaged string"

    def unwrap_body(parsed: Column) -> Column:
        before, body, after = (F.get(parsed["items"], index) for index in range(3))
        has_sentinels = (F.get(before, 0)["V"] == body_hash) & (
            F.get(after, 0)["V"] == body_hash
        )
        return F.when(
            parsed.damaged.isNull() & has_sentinels & F.forall(body, F.isnotnull), body
        )

    # Binding the result to a lambda argument keeps Spark from parsing the body repeatedly.
    return F.transform(
        F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)), unwrap_body
    )[0]
