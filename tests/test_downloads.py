"""Test ingesting, merging and reconciling downloads. All replies are synthetic."""

import json
from decimal import Decimal

import pytest
from cubeyard.cli import main
from cubeyard.jobs.reconciliation import reconcile
from cubeyard.operators.replies import parse_full_records
from cubeyard.queries import streams
from cubeyard.sources.editions import get_latest_edition
from cubeyard.sources.files import read_reply_files
from cubeyard.sources.published import PublishedTable
from tests.support import (
    make_cell,
    cube,
    make_record,
    make_reply,
    collect_sorted,
    make_store,
    table,
)

FOUR_AXIS_CUBE = cube(1, *((f"c{n}", None, "0") for n in (1, 2, 3, 9)))
FOUR_AXIS_REPLY = make_reply(
    1,
    [make_record(v, "0", "0", "0", str(n)) for n, v in enumerate(("100", "60", "40"))],
)


def published(spark, output_dir, name):
    return PublishedTable(spark, f"{output_dir}/{name}").read()


def test_ingest_reports_every_file_and_manifest_problem(spark, tmp_path):
    input_dir = tmp_path / "a b+c%"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    body = json.dumps([{"V": "first"}, {"V": "2", "K": None}])
    files = {
        "1.json": body,
        "1.txt": body,
        "2.json": "",
        "ç +%20.json": "",
        "4.json": body,
    }
    for name, text in files.items():
        (input_dir / name).write_text(text, "utf-8")
    manifest_lines = [
        "1.json,7,true",
        "1.txt,8,false",
        "2.json,9,",
        "3.json,9,",
        "4.json,1,",
        "4.json,2,",
    ]
    (tmp_path / "manifest.csv").write_text(
        "\n".join(["file_name,table_id,has_header", *manifest_lines])
    )
    main(
        [
            "ingest",
            str(input_dir),
            "replies",
            f"--manifest={tmp_path}/manifest.csv",
            f"--output={output_dir}",
        ]
    )
    assert collect_sorted(published(spark, output_dir, "reply_files")) == [
        ("1.json", 7, True, "ok", 1, 2, "2"),
        ("1.txt", 8, False, "ok", 2, 3, "first"),
        ("2.json", 9, True, "malformed", 0, 0, None),
        ("4.json", None, True, "ok", 1, 2, "2"),
        ("ç +%20.json", None, True, "malformed", 0, 0, None),
    ]
    assert (
        published(spark, output_dir, "reply_fields").filter("table_id = 8").count() == 3
    )
    assert published(spark, output_dir, "failed_files").count() == 2
    assert collect_sorted(published(spark, output_dir, "manifest_problems")) == [
        ("3.json", "no_file"),
        ("4.json", "conflicting_entries"),
        ("ç +%20.json", "no_entry"),
    ]
    assert (
        read_reply_files(spark, str(input_dir)).select("reply_id").distinct().count()
        == 5
    )
    main(
        [
            "ingest",
            str(input_dir),
            "replies",
            "--table=5",
            "--no-header",
            f"--output={output_dir}",
        ]
    )
    assert collect_sorted(
        published(spark, output_dir, "reply_fields").groupBy("table_id").count()
    ) == [(5, 9)]
    assert (
        collect_sorted(published(spark, output_dir, "failed_replies"), "status")
        == [("malformed",)] * 2
    )


def count_latest_edition_rows(spark, path: str) -> int:
    return spark.read.parquet(get_latest_edition(spark, path).folder).count()


def test_stream_writes_only_series_in_current_micro_batch(spark, tmp_path):
    for year, n_units in ((2023, 900), (2024, 2)):
        records = [
            make_record(str(u), unit=f"6/{u}", period=str(year)) for u in range(n_units)
        ]
        replies_df = table(
            spark,
            "saved_replies",
            [make_reply(year * t, records, table=t) for t in (1, 2, 3)],
        )
        replies_df.write.mode("append").parquet(f"{tmp_path}/saved_replies.parquet")
        latest_df = streams.stream_latest_values(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert count_latest_edition_rows(spark, f"{tmp_path}/output/latest_figures") == 6
    assert collect_sorted(latest_df.groupBy("period_code").count()) == [
        ("2023", 2694),
        ("2024", 6),
    ]


def test_reconciliation_counts_and_lists_each_mismatch_type(spark, tmp_path):
    local_values = {"1": "1.005", "2": None, "3": 5, "4": None, "5": 8}
    store = make_store(
        spark,
        cube_catalog=[cube(1)],
        cube_periods=[(1, "2024", None)],
        cube_variables=[(1, "1", None, 2, 3, True, True)],
        cube_cells=[
            make_cell(value, unit=f"n6/{code}") for code, value in local_values.items()
        ],
    )
    remote_values = [
        ("1", "9"),
        ("1", "1.010"),
        ("2", ".."),
        ("3", "2.5"),
        ("4", "0"),
        ("6", None),
    ]
    body = [make_record(value, unit=f"6/{code}") for code, value in remote_values]
    replies = [
        *[make_reply(1, body, path="/t/1/n6/all")] * 2,
        make_reply(2, [], path="/t/1/n6/all"),
        make_reply(3, body[1:2], path="/t/1/n6/1/d/m/f/c"),
        make_reply(4, [], path="/t/1/n3/all"),
        make_reply(5, body, path="/t/1/f/n"),
        make_reply(6, body, path="/t/2"),
        make_reply(7, "Server Error", path="/t/1/n6/all"),
    ]
    assert collect_sorted(
        reconcile(table(spark, "saved_replies", replies), store, str(tmp_path))
    ) == [
        (1, 1, 2, 2, 1, 1, Decimal("2.5")),
        (2, 1, 0, 0, 5, 0, None),
        (3, 1, 0, 1, 0, 0, Decimal("0.005")),
        (4, 1, 0, 0, 0, 0, None),
    ]
    mismatches_df = published(spark, tmp_path, "differing_cells").filter("reply_id = 1")
    assert collect_sorted(
        mismatches_df, "geo_code", "local_value", "remote_value", "outcome"
    ) == [
        ("3", 5, Decimal("2.5"), "different"),
        ("4", None, 0, "different"),
        ("5", 8, None, "local_only"),
        ("6", None, None, "remote_only"),
    ]
    assert collect_sorted(
        published(spark, tmp_path, "uncompared_replies"), "reply_id", "reason"
    ) == [
        (5, "format_without_codes"),
        (6, "path_unknown_table"),
        (7, "reply_server_error"),
    ]
