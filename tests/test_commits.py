"""Test multi-table commits, group replacement and upserts."""

import random
from dataclasses import replace
from datetime import date
from itertools import product

import pytest

from cubeyard import (
    Classification,
    CubeDesign,
    Measure,
    Store,
)
from cubeyard.sources.published import PublishedTable, Snapshot, commit
from cubeyard.sources.schemas import create_literal_df
from cubeyard.store import MEMBER_TABLES
from tests.support import data_dir, collect_sorted, table

SCHEMA = "team string, member int, score int"
FIVE_AXIS_DESIGN = CubeDesign(
    table_id=7,
    title="Made-up sales",
    unit_level="n1",
    unit_column="nation",
    levels=("n1",),
    date_column="day",
    period="month",
    classifications=[
        Classification(f"c{k}", name, name) for k, name in enumerate("abcde", 1)
    ],
    measures=(Measure("1", "Revenue", "sum", "price"),),
)
SALES = [
    (1, date(2024, 1, 5), *"xxxxx", 1),
    (1, date(2024, 1, 6), *"xxxxy", 10),
    (1, date(2024, 1, 7), *"yxxyy", 100),
    (1, date(2024, 2, 1), *"xxxx", None, 1000),
]


def contents(store: Store) -> list:
    return [
        collect_sorted(store.table(name)) for name in ("cube_cells", *MEMBER_TABLES)
    ]


def test_multi_table_commit_is_atomic_and_snapshot_isolated(spark, tmp_path):
    def write_scores(transaction: Snapshot, score: int) -> None:
        transaction.replace_all(
            dict.fromkeys("ab", create_literal_df(spark, [("x", 1, score)], SCHEMA))
        )

    def read_scores(snapshot: Snapshot) -> list[int]:
        return [snapshot.table(name).read().first().score for name in "ab"]

    store_dir = str(tmp_path)
    with commit(spark, store_dir) as transaction:
        write_scores(transaction, 1)
    with pytest.raises(KeyboardInterrupt), commit(spark, store_dir) as transaction:
        write_scores(transaction, 2)
        raise KeyboardInterrupt
    assert PublishedTable(spark, f"{store_dir}/a").read().first().score == 1
    with commit(spark, store_dir) as transaction:
        write_scores(transaction, 3)
        pre_commit_snapshot = Snapshot.take(spark, store_dir)
        assert read_scores(transaction) == [3, 3]
    assert (
        read_scores(pre_commit_snapshot),
        read_scores(Snapshot.take(spark, store_dir)),
    ) == ([1, 1], [3, 3])
    assert len(PublishedTable(spark, f"{store_dir}/a").obsolete_editions()) == 2


def test_interleaved_group_replacements_and_upserts_match_dict_model(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cubeyard.sources.published.MAX_DELTAS", 2)
    rng, teams = random.Random(3), ["007", "7", None]
    expected = dict.fromkeys(product(teams, range(3)), 0)

    def to_df(entries: dict):
        return create_literal_df(
            spark, [(*key, score) for key, score in entries.items()], SCHEMA
        )

    overlay_table = PublishedTable(spark, str(tmp_path), SCHEMA).over(to_df(expected))
    for step in range(1, 11):
        team = rng.choice(teams)
        updates = {(team, member): step for member in rng.sample(range(4), step % 3)}
        if step % 2:
            overlay_table.replace_groups(
                create_literal_df(spark, [(team,)], "team string"), to_df(updates)
            )
            expected = {key: score for key, score in expected.items() if key[0] != team}
        else:
            overlay_table.upsert(to_df(updates), ["team", "member"])
        expected |= updates
        assert collect_sorted(overlay_table.read()) == collect_sorted(to_df(expected))
    assert sum("gathered" in path.name for path in tmp_path.iterdir()) == 4
