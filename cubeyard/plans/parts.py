"""One shuffle of the cells that serves both their lookups and the groups that follow.

A cell takes a few bytes in a file, several times that in every shuffle, and as much again whenever
a sort spills. So the cells move once, and what describes them is brought to where they lie.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.model import CELL_KEY
from cubeyard.plans.joins import MAX_HOT_KEYS, count_by_key, sort_merge_join, join_on
from cubeyard.plans.sizing import fits_broadcast, estimate_partition_count
from cubeyard.plans.staging import stage_to_disk

SALT_COLUMN = "part_no"
# A frequent key gets a part for this many of its rows, up to that many parts for each task.
ROWS_PER_PART, PARTS_PER_TASK = 1000, 16


class SaltedPartitioner:
    """A division of ``rows`` by ``keys``, in which the most frequent keys have several parts.

    Dimensions are broadcast if they are ``sized_by`` tables that all allow it. Otherwise the keys
    are counted, and only the frequent keys' rows of a dimension are copied, once for each part.
    Counted keys can be given larger parts than usual, of ``part_rows`` each.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        sized_by: Sequence[DataFrame] = (),
        part_rows: int = 0,
    ) -> None:
        self.rows = rows
        self.keys = tuple(keys)
        self.tasks = estimate_partition_count(rows)
        self.part_rows = max(part_rows, ROWS_PER_PART)
        self.broadcasts = bool(sized_by) and all(map(fits_broadcast, sized_by))

    @cached_property
    def counts(self) -> DataFrame:
        """The distinct keys with their ``n_rows``."""
        return stage_to_disk(count_by_key(self.rows, self.keys), "counts")

    def deal(self, rows: DataFrame, together: Sequence[str]) -> DataFrame:
        """Shuffle ``rows`` and add ``part_no``, which is equal wherever ``together`` is.

        Groups and windows over the keys, ``part_no`` and any more columns need no other shuffle.
        """
        return self.number(rows, together).repartition(
            self.tasks, *self.keys, SALT_COLUMN
        )

    def number(self, rows: DataFrame, together: Sequence[str]) -> DataFrame:
        """Add the ``part_no`` that ``deal`` would, and leave the rows where they are."""
        part = F.pmod(F.xxhash64(*together), "n_parts").cast("int")
        return (
            self._with_n_parts(rows)
            .withColumn(SALT_COLUMN, F.coalesce(part, F.lit(0)))
            .drop("n_parts")
        )

    def join(
        self, dealt: DataFrame, dimension: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join ``dealt`` rows to a ``dimension`` on the keys, without moving them again."""
        if self.broadcasts:
            return join_on(dealt, F.broadcast(dimension), self.keys, how)
        return sort_merge_join(
            dealt, self.copies(dimension), [*self.keys, SALT_COLUMN], how
        )

    def copies(self, dimension: DataFrame) -> DataFrame:
        """The rows of a ``dimension``, once with each ``part_no`` that their key has."""
        keys = ", ".join(self.keys)
        # No filter is inferred through generated keys, so a dimension that is itself computed from
        # the dealt rows shares their shuffle.
        return self._with_n_parts(dimension).selectExpr(
            f"* EXCEPT ({keys}, n_parts)",
            f"""inline(transform(sequence(0, coalesce(n_parts, 1) - 1),
                                 part -> struct({keys}, part AS {SALT_COLUMN})))""",
        )

    def group(self, columns: Sequence[str]) -> list[str]:
        """``columns`` as a group of dealt rows, in the order that joins keep them sorted by."""
        return [
            *self.keys,
            SALT_COLUMN,
            *(name for name in columns if name not in self.keys),
        ]

    def _with_n_parts(self, rows: DataFrame) -> DataFrame:
        most = PARTS_PER_TASK * self.tasks
        if self.broadcasts:
            return rows.withColumn("n_parts", F.lit(most))
        frequent = self.counts.filter(F.col("n_rows") > self.part_rows)
        hot = frequent.orderBy(F.desc("n_rows"), *self.keys).limit(MAX_HOT_KEYS)
        n_parts = f"int(least(ceil(n_rows / {self.part_rows}), {most})) AS n_parts"
        return join_on(
            rows, F.broadcast(hot.selectExpr(*self.keys, n_parts)), self.keys, "left"
        )


def salted_lookup_join(
    cells: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """A lookup that, if it has to shuffle the ``cells``, sizes its tasks by their memory.

    Cells that are costly to compute can have their keys ``counted_in`` the scan they come from.
    """
    parts = SaltedPartitioner(
        cells if counted_in is None else counted_in, keys, [dimension]
    )
    identity = [name for name in CELL_KEY if name in cells.columns]
    dealt = cells if parts.broadcasts else parts.deal(cells, identity)
    return parts.join(dealt, dimension, how).drop(SALT_COLUMN)
