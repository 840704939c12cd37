"""Tests for published tables, exports and directory-based file readers."""

import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from cubeyard.sources.files import (
    read_page_files,
    read_reply_files,
    read_search_files,
    read_whole_text_files,
)
from cubeyard.sources.published import PublishedTable
from cubeyard.sources.schemas import create_literal_df
from tests.support import make_timestamp, get_physical_plan, collect_sorted, table

SCHEMA = "code string, n int"


def test_replace_partitions_overwrites_only_written_partitions(spark, tmp_path):
    published = PublishedTable(spark, str(tmp_path), SCHEMA)
    initial_df = create_literal_df(spark, [("007", 1), ("007", 2), ("7", 3)], SCHEMA)
    snapshot_df = published.replace(initial_df, partition_by="code")
    published.replace_partitions(
        create_literal_df(spark, [("007", 4), ("a/b", 5)], SCHEMA)
    )
    published.replace_partitions(create_literal_df(spark, [], SCHEMA))
    assert collect_sorted(published.read()) == [("007", 4), ("7", 3), ("a/b", 5)]
    assert collect_sorted(snapshot_df) == collect_sorted(initial_df)
    assert "PartitionFilters: [(code" in get_physical_plan(published.read_key(code="7"))
    assert published.obsolete_editions() == []
    published.replace_partitions(create_literal_df(spark, [("7", 6)], SCHEMA))
    assert [Path(path).name[:14] for path in published.obsolete_editions()] == [
        "edition=000003",
        "edition=000001",
    ]


@pytest.mark.parametrize(
    "layout", [{}, {"partition_by": "code"}, {"bucket_by": ["code"]}]
)
def test_failed_write_leaves_table_unchanged_and_retry_succeeds(
    spark, tmp_path, layout
):
    published = PublishedTable(spark, str(tmp_path), SCHEMA)
    assert not published.exists()
    published.replace(create_literal_df(spark, [("a", 1)], SCHEMA), **layout)
    failing_df = published.read().withColumn("n", F.raise_error("stopped").cast("int"))
    with pytest.raises(SparkRuntimeException):
        published.replace_partitions(failing_df)
    assert collect_sorted(published.read()) == [("a", 1)]
    published.replace_partitions(create_literal_df(spark, [("a", 2)], SCHEMA))
    assert collect_sorted(published.read()) == [("a", 2)]


def test_upsert_deltas_are_compacted_then_merged_into_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cubeyard.sources.published.MAX_DELTAS", 2)
    published = PublishedTable(spark, str(tmp_path), SCHEMA)
    expected = {str(n): 0 for n in range(3000)}
    published.replace(
        create_literal_df(spark, list(expected.items()), SCHEMA), bucket_by=["code"]
    )
    bulk_changes = {str(n): n for n in range(20_000)}
    for changes in ({"7": 1, "new": 1}, {"7": 2}, {}, {"8": 3}, bulk_changes):
        published.upsert(
            create_literal_df(spark, list(changes.items()), SCHEMA), ["code"]
        )
        expected |= changes
        assert collect_sorted(published.read()) == sorted(expected.items())
        assert collect_sorted(published.read_key(code="7")) == [("7", expected["7"])]
    edition_types = [
        edition_dir.name.split("-")[1] for edition_dir in sorted(tmp_path.iterdir())
    ]
    assert edition_types == [
        "whole",
        "delta",
        "delta",
        "delta",
        "gathered",
        "delta",
        "delta",
        "whole",
    ]
    assert len(published.obsolete_editions()) == 7


def test_files_without_success_marker_are_ignored(spark, tmp_path):
    published = PublishedTable(spark, str(tmp_path), SCHEMA)
    published.replace(create_literal_df(spark, [("a", 1)], SCHEMA))
    no_marker_writer = create_literal_df(spark, [("a", 2)], SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{tmp_path}/edition=000002-whole")
    assert collect_sorted(published.read()) == [("a", 1)]
    assert collect_sorted(
        published.replace(create_literal_df(spark, [("a", 3)], SCHEMA))
    ) == [("a", 3)]


def test_file_readers_load_whole_files_and_match_table_schemas(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    (tmp_path / "more").mkdir()
    for file_name in ("12.json", "more/12.json", "notes.json"):
        (tmp_path / file_name).write_text(f"ação\n{file_name}", "utf-8")
        os.utime(tmp_path / file_name, (0, 1735689600))
    replies_df = read_reply_files(spark, str(tmp_path), table_id=5)
    rows = collect_sorted(replies_df, "reply_id", "table_id", "fetched_at", "body")
    assert rows[-1] == (12, 5, make_timestamp(), "ação\n12.json")
    assert len({row[0] for row in rows}) == 3
    for table_name, reader in (
        ("saved_replies", read_reply_files),
        ("description_pages", read_page_files),
        ("saved_searches", read_search_files),
    ):
        assert (
            reader(spark, str(tmp_path)).dtypes == table(spark, table_name, []).dtypes
        )


@pytest.mark.parametrize("by_executors", [True, False])
def test_reads_nested_and_empty_files_without_collecting_paths_in_python(
    spark, tmp_path, monkeypatch, by_executors
):
    visible_files = {
        "7.txt": "",
        "a b/c%20/deep.gz": "not packed",
        "a b/é": "",
        "z/1": "x" * 100_000,
    }
    visible_files |= {f"many/{n}": str(n) for n in range(50)}
    for file_name, text in {
        **visible_files,
        "_hidden/1": "x",
        "a b/.1": "x",
        "2._COPYING_": "x",
    }.items():
        (tmp_path / file_name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file_name).write_text(text, "utf-8")
    (tmp_path / "bare").mkdir()
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    if not by_executors:
        monkeypatch.setattr("cubeyard.sources.files.Folder.at", lambda *_: None)
    files_df = read_whole_text_files(spark, str(tmp_path))
    assert collect_sorted(files_df, "file_name", "text") == sorted(
        visible_files.items()
    )
    assert ("binaryFile" not in get_physical_plan(files_df)) == by_executors


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert read_whole_text_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_whole_text_files(spark, f"{tmp_path}/missing")
