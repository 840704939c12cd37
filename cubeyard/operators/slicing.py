"""Entry point for slicing a cube by variable, period, territory and category."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cubeyard import selection as arguments
from cubeyard.functions.categories import N_LEADING_CATEGORIES, category_at
from cubeyard.functions.text import make_labels_unique
from cubeyard.model import DEFAULT_VARIABLES, MORE_CATEGORIES, VALUE_LABEL
from cubeyard.operators.presentation import (
    DESCRIPTORS,
    round_to_precision,
    apply_format,
)
from cubeyard.operators.selectors import (
    select_default_variables,
    resolve_periods,
    select_periods,
    select_territories,
)
from cubeyard.plans.staging import run_concurrently
from cubeyard.selection import Selection
from cubeyard.store import Store

logger = logging.getLogger("cubeyard")

# Column labels for level, unit, period and variable, in the style of the service's responses.
_DIMENSION_LABELS = ("Nível", "Território", "Período", "Variável")
_CODE_LABEL_TEMPLATE = "{} (Código)"


def slice_cube(
    store: Store,
    table: Any = None,
    variable: Any = DEFAULT_VARIABLES,
    period: Any = "last",
    geo: Any = None,
    geo_filter: Any = None,
    classific: Any = "all",
    category: Any = "all",
    header: bool = True,
    format: int = 4,
    digits: Any = "default",
    path: str | None = None,
) -> DataFrame:
    """Return the stored cells of one cube that match every dimension filter, as a flat table.

    Args:
        store: The store that holds the cube.
        table: The id of one cube.
        variable: One or more codes, or 'allxp' for the cube's default variables.
        period: 'last', 'all', ``{'last': 12}``, ``{'first': 3}``, or codes and ranges as strings,
            such as ``['202212', '202401-202406']``.
        geo: One or more level names, such as ``['State', 'City']``; defaults to the nation.
        geo_filter: One entry per level, by position: codes of that level, ``{'State': 3}`` for
            the units contained in the given units, or None for all units.
        classific: The classifications to break down by, or 'all'. The remaining classifications
            are filtered to their totals.
        category: One list of categories per classification, by position, or 'all'.
        header: Whether columns are named by description ('Valor') or by key ('cell_value').
        format: 1 codes; 2 names; 3 names, with codes for the territory; 4 codes and names.
        digits: 'default', 'max', a count from 0 to 9, or ``{variable code: count}``.
        path: A saved path (see ``cubeyard.selection``), which overrides all of the above.

    Raises:
        ValueError, TypeError: The arguments conflict, or the table, a variable or a
            classification is not in the catalog. Unknown units, periods and categories do not
            raise; they match no rows.
    """
    if path is not None:
        selection = arguments.parse_path(path, store.levels)
        logger.warning(
            "The saved path decides the slice; all other arguments are ignored."
        )
    else:
        selection = Selection(
            table_id=arguments.parse_table_id(table),
            variables=arguments.parse_variables(variable),
            periods=arguments.parse_periods(period),
            territories=arguments.parse_territories(geo, geo_filter, store.levels),
            categories=arguments.parse_categories(classific, category),
            header=arguments.parse_header(header),
            format=arguments.parse_format(format),
            precision=arguments.parse_precision(digits),
        )
    return execute_selection(store, selection)


def execute_selection(store: Store, selection: Selection) -> DataFrame:
    """Validate a selection against the catalog and execute it, reading only its cube."""
    cube = store.only(selection.table_id)
    # The store caches these hierarchy traversals for reuse in ``select_territories``.
    container_filters = {(t.inside, t.codes) for t in selection.territories if t.inside}
    classifications, periods, *_ = run_concurrently(
        store.spark,
        partial(_get_classifications, store, selection.table_id),
        lambda: resolve_periods(cube.periods, selection.periods),
        partial(_validate_variables, cube, selection),
        *(partial(store.units_within, *containers) for containers in container_filters),
    )
    cells, breakdowns = _select_categories(
        store.cube(selection.table_id), classifications, selection
    )
    if selection.variables is None:
        cells = select_default_variables(cells, cube.variables)
    else:
        cells = cells.filter(F.col("variable_code").isin(list(selection.variables)))
    cells = select_periods(cells, cube.periods, periods)
    cells = select_territories(cells, store, selection.territories)
    cells = round_to_precision(cells, cube.variables, selection.precision)
    formatted = apply_format(cells, cube, selection.format, list(breakdowns)).drop(
        "table_id"
    )
    return with_column_names(formatted, breakdowns, selection.header)


def with_column_names(
    df: DataFrame, breakdowns: Mapping[int, Row], header: bool
) -> DataFrame:
    """Rename a slice's columns by description or key; ``breakdowns`` holds its classifications."""
    names = _build_column_labels(breakdowns) if header else _keys(breakdowns)
    return df.toDF(
        *_make_names_unique([names.get(column, column) for column in df.columns])
    )


def _get_classifications(store: Store, table_id: int) -> list[Row | None]:
    """Return all of a cube's classifications from the catalog, in the cube's order."""
    entry = (
        store.catalog.filter(F.col("table_id") == table_id)
        .select("classifications")
        .first()
    )
    if entry is None:
        raise ValueError(f"The catalog has no table {table_id}.")
    return entry.classifications or []


def _validate_variables(cube: Store, selection: Selection) -> None:
    if selection.variables is None:
        return
    is_requested = F.col("variable_code").isin(list(selection.variables))
    found = cube.variables.filter(is_requested).select("variable_code").collect()
    unknown = sorted(set(selection.variables) - {code for (code,) in found})
    if unknown:
        raise ValueError(f"Table {selection.table_id} has no variables {unknown}.")


def _select_categories(
    cells: DataFrame, catalog_entries: Sequence[Row | None], selection: Selection
) -> tuple[DataFrame, dict[int, Row]]:
    """Return the cells in the requested categories and the classifications to break down by."""
    requested = selection.categories
    classifications = {
        k: entry for k, entry in enumerate(catalog_entries, 1) if entry is not None
    }
    unknown = sorted(
        set(requested or ()) - {c.classific_code for c in classifications.values()}
    )
    if unknown:
        raise ValueError(
            f"Table {selection.table_id} has no classifications {unknown}."
        )
    breakdowns = {
        k: c
        for k, c in classifications.items()
        if requested is None or c.classific_code in requested
    }
    num_positions = max(len(catalog_entries), N_LEADING_CATEGORIES)
    cells = cells.filter(
        f"coalesce(array_size({MORE_CATEGORIES}), 0) <= {num_positions - N_LEADING_CATEGORIES}"
    )
    for k in range(1, num_positions + 1):
        category = F.expr(category_at(k))
        classification = classifications.get(k)
        if classification is None:
            cells = cells.filter(category.isNull())
        elif k not in breakdowns:
            if classification.total_code is None:
                raise ValueError(
                    f"Classification {classification.classific_code} of table"
                    f" {selection.table_id} has no total, so it must be named."
                )
            cells = cells.filter(category == classification.total_code)
        elif requested and requested[classification.classific_code] is not None:
            cells = cells.filter(
                category.isin(list(requested[classification.classific_code]))
            )
    return cells, breakdowns


def _keys(breakdowns: Mapping[int, Row]) -> dict[str, str]:
    keys = {}
    for k, classification in breakdowns.items():
        code = classification.classific_code or f"cat{k}"
        keys |= {f"cat{k}": code, f"cat{k}_name": f"{code}_name"}
    return keys


def _build_column_labels(breakdowns: Mapping[int, Row]) -> dict[str, str]:
    descriptors = dict(zip(DESCRIPTORS, _DIMENSION_LABELS, strict=True))
    for k, classification in breakdowns.items():
        label = (
            classification.classific_name or classification.classific_code or f"cat{k}"
        )
        descriptors[f"cat{k}", f"cat{k}_name"] = label
    labels = {"cell_value": VALUE_LABEL}
    for (code, name), label in descriptors.items():
        labels |= {code: _CODE_LABEL_TEMPLATE.format(label), name: label}
    return labels


def _make_names_unique(names: list[str]) -> list[str]:
    """Make column names unique, preserving the name of the last (value) column."""
    value_name, *other_names = make_labels_unique([names[-1], *names[:-1]])
    return [*other_names, value_name]
