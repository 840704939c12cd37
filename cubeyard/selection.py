"""Parse call arguments or a saved path into the selection that defines a cube slice.

A *path* is a sequence of ``/key/value`` pairs in any order, with spaces encoded as ``%20``::

    /t/101                        the cube (required)
    /n6/all  /n6/1,7              every unit of a level, or listed ones (levels may repeat)
    /n6/in n3 3,8                 the units of a level within listed units of another
    /p/all  /p/last  /p/first 3   periods; or codes and ranges: /p/202212,202401-202406
    /v/allxp  /v/1,2              the default variables, or listed ones
    /c1/all  /c1/0,2              categories; an omitted classification is fixed at its total
    /f/a  /f/u  /f/n  /f/c        codes and names, territory codes and names, names, codes
    /h/y  /h/n                    columns named by description, or by key
    /d/s  /d/m  /d/2  /d/v4 1     decimals: default, maximum, fixed, or fixed for one variable
"""

import logging
import re
import warnings
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import IntEnum
from itertools import zip_longest
from typing import Any

from cubeyard.model import (
    DEFAULT_VARIABLES,
    NATION_LEVEL,
    NATION_CODE,
    STANDARD_LEVELS,
    Level,
)

logger = logging.getLogger("cubeyard")

# Path syntax regexes, shared by Python and the JVM. Quantifiers are possessive because the JVM
# would otherwise overflow its stack on a list of thousands of codes.
_CODES_PATTERN = r"[0-9]++(?:,[0-9]++)*+"
_PERIOD_ITEM_PATTERN = r"(?:[0-9]{6}(?:-[0-9]{6})?|[0-9]{4}(?:-[0-9]{4})?)"
_PERIOD_COUNT_PATTERN = r"(?=0*[1-9])[0-9]{1,9}"
_PERIODS_PATTERN = rf"(?:all|(?:first|last) {_PERIOD_COUNT_PATTERN}|last|{_PERIOD_ITEM_PATTERN}(?:,{_PERIOD_ITEM_PATTERN})*+)"
_PAIR_PATTERNS = (
    r"t/[0-9]{1,18}",
    rf"n[0-9]+/(?:all|(?:in n[0-9]+ )?{_CODES_PATTERN})",
    rf"p/{_PERIODS_PATTERN}",
    rf"v/(?:{DEFAULT_VARIABLES}|{_CODES_PATTERN})",
    rf"c[0-9]+/(?:all|{_CODES_PATTERN})",
    r"f/[aunc]",
    r"h/[yn]",
    r"d/(?:[sm]|(?:v[0-9]+ )?[0-9])",
)
PATH_PATTERN = f"(?:/(?:{'|'.join(_PAIR_PATTERNS)}))++"


class Format(IntEnum):
    """Output format that determines which code and name columns a slice includes."""

    CODES = 1
    NAMES = 2
    TERRITORY_CODES_AND_NAMES = 3
    CODES_AND_NAMES = 4


# Maps the value of a path's /f key to its format.
FORMAT_BY_LETTER = {
    "c": Format.CODES,
    "n": Format.NAMES,
    "u": Format.TERRITORY_CODES_AND_NAMES,
    "a": Format.CODES_AND_NAMES,
}


@dataclass(frozen=True)
class Territory:
    """Units of a ``level``: all, the ``codes``, or those within ``codes`` of level ``inside``."""

    level: str
    codes: tuple[str, ...] | None = None
    inside: str | None = None


@dataclass(frozen=True)
class Periods:
    """Period filter: the first or last (``edge``) ``count``, inclusive ``ranges``, or all."""

    edge: str | None = None
    count: int = 1
    ranges: tuple[tuple[str, str], ...] = ()

    @classmethod
    def parse(cls, text: str) -> "Periods":
        """Parse 'all', 'last', 'last N', 'first N', or comma-separated codes and ranges."""
        if not re.fullmatch(_PERIODS_PATTERN, text):
            raise ValueError(
                f"Bad period {text!r}: use 'all', 'last', 'last N', 'first N',"
                " codes such as '2024' or '202403', or ranges such as '202401-202406'."
            )
        if text == "all":
            return cls()
        if text.startswith(("first", "last")):
            edge, _, count = text.partition(" ")
            return cls(edge, int(count or 1))
        bounds = (item.split("-") for item in text.split(","))
        return cls(ranges=tuple((codes[0], codes[-1]) for codes in bounds))


@dataclass(frozen=True)
class Precision:
    """Decimal places: each variable's 'default' or 'max', or a count; ``by_variable`` overrides."""

    digits: str | int = "default"
    by_variable: Mapping[str, int] = field(default_factory=dict)


NATIONAL_TERRITORY = Territory(NATION_LEVEL, (NATION_CODE,))


@dataclass(frozen=True)
class Selection:
    """The filters and output options that define a slice of one cube.

    ``variables=None`` selects the default variables. ``categories`` maps each classification
    to break down by to its selected categories, or to None for all; the cube's other
    classifications are fixed at their totals. ``categories=None`` breaks down by all of them.
    """

    table_id: int
    variables: tuple[str, ...] | None = None
    periods: Periods = Periods("last")
    territories: tuple[Territory, ...] = (NATIONAL_TERRITORY,)
    categories: Mapping[str, tuple[str, ...] | None] | None = None
    header: bool = True
    format: Format = Format.CODES_AND_NAMES
    precision: Precision = field(default_factory=Precision)


def parse_path(path: str, levels: Sequence[Level] = STANDARD_LEVELS) -> Selection:
    """Parse a saved path into a ``Selection``."""
    if not isinstance(path, str):
        raise TypeError(f"A saved path must be one string, not {path!r}.")
    decoded_path = path.replace("%20", " ")
    if not re.fullmatch(PATH_PATTERN, decoded_path):
        raise ValueError(f"{path!r} is not a run of known /key/value pairs.")
    pairs = re.findall("/([^/]+)/([^/]+)", decoded_path)
    level_pairs = [(key, value) for key, value in pairs if key.startswith("n")]
    values = {key: value for key, value in pairs if not key.startswith("n")}
    if "t" not in values or len(values) + len(level_pairs) < len(pairs):
        raise ValueError(f"{path!r} must name one table and may repeat only levels.")
    levels_by_code = {level.code: level for level in levels}
    territories = tuple(
        _parse_path_territory(key, value, levels_by_code) for key, value in level_pairs
    )
    return Selection(
        table_id=int(values["t"]),
        variables=parse_variables(values.get("v", DEFAULT_VARIABLES).split(",")),
        periods=Periods.parse(values.get("p", "last")),
        territories=territories or (NATIONAL_TERRITORY,),
        categories={
            k: _parse_members(v.split(","))
            for k, v in values.items()
            if k.startswith("c")
        },
        header=values.get("h") != "n",
        format=FORMAT_BY_LETTER[values.get("f", "a")],
        precision=_parse_path_precision(values.get("d", "s")),
    )


def parse_table_id(table: Any) -> int:
    """Parse an argument that must contain exactly one numeric table ID."""
    codes = _parse_codes(table)
    if len(codes) != 1 or not re.fullmatch("[0-9]{1,18}", codes[0]):
        raise ValueError(f"A slice takes exactly one numeric table id, not {table!r}.")
    return int(codes[0])


def parse_variables(variable: Any) -> tuple[str, ...] | None:
    """Return the listed variable codes, or None for the default variables."""
    codes = _parse_codes(variable)
    return None if codes in ((), (DEFAULT_VARIABLES,)) else codes


def parse_periods(period: Any) -> Periods:
    """Parse ``{'last': 12}``, ``{'first': 3}``, or one or more strings in path syntax."""
    if isinstance(period, Mapping):
        if len(period) != 1 or not set(period) <= {"first", "last"}:
            raise ValueError(
                f"Count periods from either 'first' or 'last', not as {period!r}."
            )
        ((edge, count),) = period.items()
        return Periods.parse(f"{edge} {count}")
    items = _to_list(period)
    if not all(isinstance(item, str) for item in items):
        raise TypeError(f"Period codes are text, such as '2024', not {period!r}.")
    return Periods.parse(",".join(items) if items else "last")


def parse_territories(
    geo: Any, geo_filter: Any = None, levels: Sequence[Level] = STANDARD_LEVELS
) -> tuple[Territory, ...]:
    """Pair level names with filters by position; unpaired levels select all their units.

    ``geo_filter`` has one entry per level: None, codes of that level, or ``{level name: codes}``
    or ``(level name, codes)`` for the units within those parent units. A mapping is treated as
    one entry per item, in order.
    """
    levels_by_name = {level.name: level for level in levels}
    requested_levels = _resolve_levels(_to_list(geo), levels_by_name)
    if isinstance(geo_filter, Mapping):
        geo_filter = [{name: codes} for name, codes in geo_filter.items()]
    filters = _to_list(geo_filter)
    if [level.code for level in requested_levels] in ([], [NATION_LEVEL]):
        if filters:
            logger.warning("geo_filter is ignored, because the slice is national.")
        return (NATIONAL_TERRITORY,)
    if len(filters) > len(requested_levels):
        raise ValueError(
            f"{len(filters)} filters are too many for {len(requested_levels)} level(s);"
            " several codes for one level go in one inner list."
        )
    return tuple(
        _parse_territory_filter(level, entry, levels_by_name)
        for level, entry in zip_longest(requested_levels, filters)
    )


def parse_categories(classific: Any, category: Any = None) -> dict | None:
    """Pair classifications with category lists by position; unpaired ones select all."""
    classifications = _parse_members(classific)
    is_unfiltered = category is None or category in ("all", [], ())
    if classifications is None:
        if not is_unfiltered:
            logger.warning("category is ignored, because no classification is named.")
        return None
    if len(set(classifications)) < len(classifications):
        raise ValueError(f"A classification is named twice in {classific!r}.")
    if is_unfiltered:
        return dict.fromkeys(classifications)
    if not isinstance(category, (list, tuple)):
        raise TypeError(
            "category must be 'all' or a list with one entry per classification."
        )
    if len(category) > len(classifications):
        raise ValueError(
            f"{len(category)} category lists are too many for {len(classifications)} classification(s)."
        )
    return {
        code: _parse_members(members)
        for code, members in zip_longest(classifications, category)
    }


def parse_header(header: Any) -> bool:
    """Validate the flag that controls whether columns are named by description."""
    if header not in (True, False):
        raise TypeError(f"header must be True or False, not {header!r}.")
    return bool(header)


def parse_format(number: Any) -> Format:
    """Return the format with this number, or the default (with a warning if it is invalid)."""
    if number in tuple(Format):
        return Format(number)
    if number is not None:
        warnings.warn(f"format {number!r} is not 1 to 4; using format 4.", stacklevel=3)
    return Format.CODES_AND_NAMES


def parse_precision(digits: Any) -> Precision:
    """Parse 'default', 'max', 0 to 9 or ``{variable: 0 to 9}``; else warn and use the default."""
    if digits in (None, "default", "max"):
        return Precision(digits or "default")
    counts = digits.values() if isinstance(digits, Mapping) else [digits]
    if not all(re.fullmatch("[0-9]", str(count)) for count in counts):
        warnings.warn(
            f"digits {digits!r} is not valid; using the default digits.", stacklevel=3
        )
        return Precision()
    if isinstance(digits, Mapping):
        return Precision(
            by_variable={str(code): int(count) for code, count in digits.items()}
        )
    return Precision(int(digits))


def _to_list(argument: Any) -> list:
    """Normalize None, a scalar or an iterable to a list."""
    if argument is None:
        return []
    is_collection = isinstance(argument, Iterable) and not isinstance(argument, str)
    return list(argument) if is_collection else [argument]


def _parse_codes(argument: Any) -> tuple[str, ...]:
    items = [item for item in _to_list(argument) if item is not None]
    if any(isinstance(item, (list, tuple, Mapping)) for item in items):
        raise TypeError(f"Expected a code or a flat list of codes, not {argument!r}.")
    return tuple(map(str, items))


def _parse_members(argument: Any) -> tuple[str, ...] | None:
    codes = _parse_codes(argument)
    return None if codes in ((), ("all",)) else codes


def _resolve_levels(
    keys: Sequence[str], levels_by_key: Mapping[str, Level]
) -> list[Level]:
    unknown_keys = [key for key in keys if key not in levels_by_key]
    if unknown_keys:
        raise ValueError(
            f"Unknown territorial levels {unknown_keys}; choose from {list(levels_by_key)}."
        )
    return [levels_by_key[key] for key in keys]


def _validate_filter_level(level: Level, filter_level: Level) -> None:
    if filter_level.rank > level.rank:
        raise ValueError(
            f"{level.name} cannot be filtered by the finer level {filter_level.name}."
        )


def _parse_territory_filter(
    level: Level, entry: Any, levels_by_name: Mapping[str, Level]
) -> Territory:
    if level.code == NATION_LEVEL:
        if entry is not None:
            logger.warning(
                "The filter for %s is ignored, because it has one unit.", level.name
            )
        return NATIONAL_TERRITORY
    if isinstance(entry, tuple) and len(entry) == 2 and entry[0] in levels_by_name:
        entry = dict([entry])
    if not isinstance(entry, Mapping):
        return Territory(level.code, _parse_members(entry))
    if len(entry) != 1:
        raise ValueError(
            f"The filter for {level.name} must name one level, not {entry!r}."
        )
    ((name, codes),) = entry.items()
    (filter_level,) = _resolve_levels([name or level.name], levels_by_name)
    _validate_filter_level(level, filter_level)
    codes = _parse_members(codes)
    parent_level_code = filter_level.code if codes and filter_level != level else None
    return Territory(level.code, codes, parent_level_code)


def _parse_path_territory(
    key: str, value: str, levels_by_code: Mapping[str, Level]
) -> Territory:
    *scope, codes = value.split(" ")
    level, filter_level = _resolve_levels(
        [key, scope[-1] if scope else key], levels_by_code
    )
    _validate_filter_level(level, filter_level)
    return Territory(
        key, _parse_members(codes.split(",")), filter_level.code if scope else None
    )


def _parse_path_precision(value: str) -> Precision:
    if value.startswith("v"):
        variable, count = value.removeprefix("v").split(" ")
        return Precision(by_variable={variable: int(count)})
    return parse_precision({"s": "default", "m": "max"}.get(value, value))
