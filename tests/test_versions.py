"""Tests for store time travel and for copying or restoring cubes from earlier versions."""

import pytest

from cubeyard import Store
from cubeyard.sources.published import Snapshot, commit
from cubeyard.store import MEMBER_TABLES
from tests.support import data_dir


def contents(store: Store, table_id: int) -> dict[str, list[str]]:
    cube_store = store.only(table_id)
    table_names = ("cube_cells", *MEMBER_TABLES)
    return {
        name: sorted(map(repr, cube_store.table(name).collect()))
        for name in table_names
    }


def test_versions_are_isolated_and_failed_commit_creates_no_version(spark, tmp_path):
    def commit_rows(n_rows: int, fail: bool = False) -> None:
        with commit(spark, str(tmp_path)) as transaction:
            transaction.table("numbers").replace(spark.range(n_rows))
            if fail:
                raise InterruptedError

    commit_rows(1)
    with pytest.raises(InterruptedError):
        commit_rows(9, fail=True)
    commit_rows(2)
    snapshot = Snapshot.take(spark, str(tmp_path))
    assert snapshot.version == 2
    assert [
        snapshot.as_of(version).table("numbers").read().count() for version in (1, 2)
    ] == [1, 2]
    assert not snapshot.as_of(0).table("numbers").exists()
    with pytest.raises(ValueError, match="0 to 2"):
        snapshot.as_of(3)
