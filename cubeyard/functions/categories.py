"""SQL expression builders for cells with any number of categories. Positions are 1-based."""

from collections.abc import Sequence

from cubeyard.model import LEADING_CATEGORIES, MORE_CATEGORIES

N_LEADING_CATEGORIES = len(LEADING_CATEGORIES)
# All categories as a single array with at least three elements.
ALL_CATEGORIES = f"concat(array({', '.join(LEADING_CATEGORIES)}), coalesce({MORE_CATEGORIES}, array()))"
# Non-null categories formatted with their positions, e.g. '1=R/2=0'.
CATEGORY_TEXT = (
    f"array_join(transform({ALL_CATEGORIES}, (cat, i) -> (i + 1) || '=' || cat), '/')"
)


def category_at(position: int | str) -> str:
    """Return SQL for the category at ``position``, a constant or a per-row SQL expression."""
    overflow = f"get({MORE_CATEGORIES}, {position} - {N_LEADING_CATEGORIES + 1})"
    if isinstance(position, int):
        return (
            overflow
            if position > N_LEADING_CATEGORIES
            else LEADING_CATEGORIES[position - 1]
        )
    branches = " ".join(
        f"WHEN {k} THEN {name}" for k, name in enumerate(LEADING_CATEGORIES, 1)
    )
    return f"CASE {position} {branches} ELSE {overflow} END"


def to_category_columns(categories: Sequence[str]) -> list[str]:
    """Build select expressions for a cell key's category columns from one expression per position."""
    padded = [*categories, *["CAST(NULL AS string)"] * N_LEADING_CATEGORIES]
    overflow = "CAST(NULL AS array<string>)"
    for last in range(N_LEADING_CATEGORIES, len(categories)):
        elements = ", ".join(categories[N_LEADING_CATEGORIES : last + 1])
        overflow = f"IF({categories[last]} IS NULL, {overflow}, array({elements}))"
    leading = [
        f"{category} AS {name}" for category, name in zip(padded, LEADING_CATEGORIES)
    ]
    return [*leading, f"{overflow} AS {MORE_CATEGORIES}"]


def replace_category_at(position: str, code: str) -> dict[str, str]:
    """Return SQL for each category column, replacing the category at ``position`` with ``code``."""
    column_exprs = {
        name: f"IF({position} = {k}, {code}, {name})"
        for k, name in enumerate(LEADING_CATEGORIES, 1)
    }
    before = f"slice({MORE_CATEGORIES}, 1, {position} - {N_LEADING_CATEGORIES + 1})"
    after = f"slice({MORE_CATEGORIES}, {position} - {N_LEADING_CATEGORIES - 1}, array_size({MORE_CATEGORIES}))"
    spliced = f"concat({before}, array({code}), {after})"
    column_exprs[MORE_CATEGORIES] = (
        f"IF({position} > {N_LEADING_CATEGORIES}, {spliced}, {MORE_CATEGORIES})"
    )
    return column_exprs


def all_categories_match(condition: str, axes: str = "axes") -> str:
    """Return a SQL predicate that checks ``condition`` for every ``{cat}`` and ``{axis}`` pair.

    Categories are paired with ``axes`` by position; the shorter side is padded with nulls.
    """
    leading = [
        condition.format(cat=name, axis=f"get({axes}, {index})")
        for index, name in enumerate(LEADING_CATEGORIES)
    ]
    overflow = f"""{MORE_CATEGORIES} IS NULL AND array_size({axes}) <= {N_LEADING_CATEGORIES} OR forall(
        zip_with(coalesce({MORE_CATEGORIES}, array()),
                 slice({axes}, {N_LEADING_CATEGORIES + 1}, array_size({axes})),
                 (cat, axis) -> {condition.format(cat="cat", axis="axis")}),
        holds -> holds)"""
    return " AND ".join(f"({predicate})" for predicate in (*leading, overflow))
