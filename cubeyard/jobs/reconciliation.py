"""Reconcile a local store against API replies from the publishing service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.jobs.downloads import decode_once
from cubeyard.model import CELL_KEY
from cubeyard.operators.answers import (
    EXACT_VALUE,
    answer_paths,
    for_each_request,
    prepare_batch,
    with_selection,
)
from cubeyard.operators.replies import explode_decoded_records
from cubeyard.operators.statements import code_keys, whole_statements
from cubeyard.plans.joins import sort_merge_join
from cubeyard.plans.ordering import get_latest_records
from cubeyard.plans.staging import run_concurrently, stage_to_disk
from cubeyard.sources.published import publish_all
from cubeyard.store import Store

OUTCOMES = ("equal", "different", "local_only", "remote_only")
_CELL_KEY = ("reply_id", *CELL_KEY)
# Formats other than 'a' and 'c' lack the period and variable codes needed for the join key.
_REASON_SQL = """CASE WHEN reply_status != 'ok' THEN 'reply_' || reply_status
                  WHEN status != 'ok' THEN 'path_' || status
                  WHEN format_code NOT IN ('a', 'c') THEN 'format_without_codes' END"""


def reconcile(replies: DataFrame, store: Store, output_dir: str) -> DataFrame:
    """Run each reply's API path against ``store`` and count cell comparison outcomes per reply.

    Values are compared as exact decimals with null-safe equality, after rounding local values as
    the path specifies. Publishes the returned counts as ``reconciled_replies``, all mismatches as
    ``differing_cells``, and skipped replies with their reason as ``uncompared_replies``.
    """
    requests_df = replies.selectExpr("reply_id AS request_id", "api_path")
    keys = code_keys(store.width)
    decoded_df, (selections, coverage) = run_concurrently(
        store.spark,
        lambda: decode_once(replies, keys).withColumnRenamed("status", "reply_status"),
        lambda: prepare_batch(requests_df, store),
    )
    validated_df = with_selection(
        decoded_df, selections, "status", "format_code"
    ).withColumn("reason", F.expr(_REASON_SQL))
    comparable_df = validated_df.filter("reason IS NULL")
    request_map_df = stage_to_disk(
        comparable_df.selectExpr("reply_id AS request_id", "selection_id"), "askers"
    )
    valid_selections = selections.filter("status = 'ok' AND format_code IN ('a', 'c')")
    local_df = for_each_request(
        answer_paths(valid_selections, coverage, store, EXACT_VALUE), request_map_df
    )
    remote_df = whole_statements(explode_decoded_records(comparable_df), keys)
    compared_df = stage_to_disk(_compare_cells(local_df, remote_df), "compared-cells")
    counts_df = compared_df.groupBy("reply_id").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in OUTCOMES
        ),
        F.expr(
            "CAST(max(abs(local_value - remote_value)) AS decimal(38,9)) AS max_difference"
        ),
    )
    summary_df = comparable_df.select("reply_id", "table_id").join(
        counts_df, "reply_id", "left"
    )
    tables = {
        "reconciled_replies": summary_df.fillna(
            0, [f"n_{outcome}" for outcome in OUTCOMES]
        ),
        "differing_cells": compared_df.filter("outcome != 'equal'"),
        "uncompared_replies": validated_df.filter("reason IS NOT NULL").select(
            "reply_id", "table_id", "api_path", "reason"
        ),
    }
    return publish_all(output_dir, tables)["reconciled_replies"]


def _compare_cells(local_df: DataFrame, remote_df: DataFrame) -> DataFrame:
    """Full outer join each reply's local and remote cells, returning both values and ``outcome``."""
    local_cells = local_df.selectExpr(
        "request_id AS reply_id",
        *CELL_KEY,
        "cell_value AS local_value",
        "true AS is_local",
    )
    remote_cells = get_latest_records(remote_df, _CELL_KEY, ["row_no"]).selectExpr(
        *_CELL_KEY, "cell_value AS remote_value", "true AS is_remote"
    )
    return sort_merge_join(local_cells, remote_cells, _CELL_KEY, "full").selectExpr(
        *_CELL_KEY,
        "local_value",
        "remote_value",
        """CASE WHEN is_remote IS NULL THEN 'local_only'
                WHEN is_local IS NULL THEN 'remote_only'
                WHEN local_value <=> remote_value THEN 'equal' ELSE 'different' END AS outcome""",
    )
