"""Tests that streaming output is independent of arrival order, batching and restarts."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cubeyard.queries import sql, streams
from cubeyard.sources.files import read_table_stream
from cubeyard.streaming.replies import read_failed_replies, track_reply_health
from tests.support import cube, make_timestamp, make_reply, collect_sorted, table


def add_backdated_file(arrow_table: pa.Table, base_dir: Path, table_name: str) -> None:
    """Atomically add a Parquet file to a table, with an mtime weeks before the previous file's."""
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(arrow_table, table_dir / "_arriving")
    os.utime(
        table_dir / "_arriving", (0, make_timestamp(-1000 * file_index).timestamp())
    )
    (table_dir / "_arriving").rename(table_dir / f"part-{file_index}.parquet")


def test_duplicate_reply_is_ingested_quarantined_or_reported_once(spark, tmp_path):
    # Synthetic replies: one with a fourth category, one truncated and one with no records.
    wide_body = '[{"NC":"1","D1C":"1","D2C":"2024","D3C":"1","D7C":"2","V":"5"}]'
    output_dir = f"{tmp_path}/output"
    bodies = {1: wide_body, 2: wide_body[:9], 3: "[]"}
    for reply_ids, expected_count in (([2, 3], 0), ([1, 1, 2], 1), ([1, 3], 1)):
        rows = [
            (reply_id, 7, "/t/7", make_timestamp(0), False, bodies[reply_id])
            for reply_id in reply_ids
        ]
        add_backdated_file(
            table(spark, "saved_replies", rows).toArrow(), tmp_path, "saved_replies"
        )
        assert (
            streams.stream_reply_ingest(spark, str(tmp_path), output_dir).count()
            == expected_count
        )
    failed_rows = collect_sorted(read_failed_replies(spark, output_dir))
    assert failed_rows == [
        (2, 7, make_timestamp(0), "/t/7", "malformed", wide_body[:9])
    ]
    assert collect_sorted(
        spark.read.parquet(f"{output_dir}/overfull_records"), "reply_id"
    ) == [(1,)]


def test_late_page_updates_first_seen_and_duplicate_pages_count_once(spark, tmp_path):
    def make_page(page_id: int, hours: int, table_id: int, periods: str) -> tuple:
        html = f"<b id=lblNumeroTabela>{table_id}</b><b id=lblPeriodoDisponibilidade>{periods}"
        return (page_id, make_timestamp(hours), html)

    add_backdated_file(
        table(spark, "cube_catalog", [cube(1)]).toArrow(), tmp_path, "cube_catalog"
    )
    add_backdated_file(
        table(spark, "cube_periods", [(1, "2023", None)]).toArrow(),
        tmp_path,
        "cube_periods",
    )
    duplicate_page = make_page(1, 9000, 1, "2023, 2024, 2024")
    for batch in (
        [duplicate_page, make_page(2, 0, 8, "2024")],
        [duplicate_page, make_page(3, 1, 1, "2024")],
    ):
        add_backdated_file(
            table(spark, "description_pages", batch).toArrow(),
            tmp_path,
            "description_pages",
        )
        releases_df = streams.stream_new_periods(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert collect_sorted(releases_df) == [(1, "2024", make_timestamp(1), 3, 2)]


def test_output_table_is_readable_while_stream_is_running(spark, tmp_path):
    (tmp_path / "saved_replies.parquet").mkdir()
    replies_df = read_table_stream(spark, str(tmp_path), "saved_replies")
    health_stream = track_reply_health(
        replies_df, f"{tmp_path}/output", interval="100 milliseconds"
    )
    try:
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
        assert health_stream.read().isEmpty()
        for n in (1, 2):
            add_backdated_file(
                table(spark, "saved_replies", [make_reply(n, "")]).toArrow(),
                tmp_path,
                "saved_replies",
            )
            health_stream.queries[0].processAllAvailable()
            assert collect_sorted(health_stream.read(), "hour_start", "n_failed") == [
                (make_timestamp(), n)
            ]
    finally:
        health_stream.stop()
