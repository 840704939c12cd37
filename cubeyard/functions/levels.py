"""Mappings between the codes, names and ranks of the territorial levels."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cubeyard.model import Level

LevelField = Literal["code", "name", "rank"]


def level_map(levels: Sequence[Level], key: LevelField, value: LevelField) -> Column:
    """Build a literal map from one field of ``levels`` to another; unknown keys yield null.

    Unlike a join, the lookup can be applied to array elements without exploding the array.
    """
    return F.create_map(
        *(F.lit(getattr(level, f)) for level in levels for f in (key, value))
    )
