"""Data model for a store of statistical cubes: key columns, constants and territorial levels.

A *cell* is a single value identified by a *cell key*: a cube, a territorial unit, a period, a
variable and one category for each of the cube's classifications, of which there can be any number.
The cell key without the period identifies a *series*.

The first three categories are stored in ``cat1`` to ``cat3`` to allow predicate pushdown. Any
others are stored in the array ``more_cats``, which has no trailing nulls. A category column is null
if the cube has no classification for it, so cell keys are always compared with null-safe equality.
"""

from typing import NamedTuple

UNIT_KEY = ("geo_level", "geo_code")
CONTAINER_KEY = ("outer_level", "outer_code")
PERIOD_KEY = ("table_id", "period_code")
VARIABLE_KEY = ("table_id", "variable_code")
CLASSIFICATION_KEY = ("table_id", "classific_code")
LEADING_CATEGORIES = ("cat1", "cat2", "cat3")
MORE_CATEGORIES = "more_cats"
CATEGORY_COLUMNS = (*LEADING_CATEGORIES, MORE_CATEGORIES)
BASE_CELL_KEY = ("table_id", *UNIT_KEY, "period_code", "variable_code")
CELL_KEY = (*BASE_CELL_KEY, *CATEGORY_COLUMNS)
SERIES_KEY = ("table_id", *UNIT_KEY, "variable_code", *CATEGORY_COLUMNS)

NATION_LEVEL = "n1"
REGION_LEVEL = "n2"
STATE_LEVEL = "n3"
METRO_REGION_LEVEL = "n7"
CITY_LEVEL = "n6"
NEIGHBORHOOD_LEVEL = "n102"
NATION_CODE = "1"

# Keyword that selects a cube's default variables in calls and request paths.
DEFAULT_VARIABLES = "allxp"
# Name of the value column when descriptive column names are used.
VALUE_LABEL = "Valor"
# Heading template for a cube's description, formatted with its number and title.
TABLE_HEADING = "Tabela %s: %s"
# Maximum number of values the publishing service returns per request.
SERVICE_VALUE_LIMIT = 20_000


def is_category_column(column: str) -> bool:
    """Return whether a column is ``more_cats`` or one of ``cat1``, ``cat2`` and so on."""
    return (
        column == MORE_CATEGORIES or column.startswith("cat") and column[3:].isdigit()
    )


class Level(NamedTuple):
    """A territorial level. A higher rank means finer granularity; levels do not form a tree."""

    code: str
    name: str
    rank: int


# The publishing service's territorial levels, from coarsest to finest.
STANDARD_LEVELS = (
    Level("n1", "Brazil", 1),
    Level("n2", "Region", 2),
    Level("n3", "State", 3),
    Level("n8", "MesoRegion", 4),
    Level("n9", "MicroRegion", 5),
    Level("n7", "MetroRegion", 6),
    Level("n13", "MetroRegionDiv", 7),
    Level("n14", "IRD", 8),
    Level("n15", "UrbAglo", 9),
    Level("n23", "PopArrang", 10),
    Level("n6", "City", 11),
    Level("n10", "District", 12),
    Level("n11", "subdistrict", 13),
    Level("n102", "Neighborhood", 14),
)
