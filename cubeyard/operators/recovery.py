"""Recover null cells whose values can be derived exactly from published totals and details.

Each pass solves the equations that have exactly one unknown, which can reduce other equations
to a single unknown. Passes repeat until no such equation remains.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeyard.model import CELL_KEY, BASE_CELL_KEY
from cubeyard.operators.totals import (
    EQUATION_KEY,
    restore_cell_keys,
    get_listed_terms,
    term_cell_key,
)
from cubeyard.plans.joins import split_by_bloom_filter
from cubeyard.plans.parts import SALT_COLUMN
from cubeyard.plans.staging import stage_to_disk
from cubeyard.store import Store

# The first pass solves most cells, so unsolved terms are split off after it, then at this interval.
PASSES_PER_STAGE = 2


def recover_cells(store: Store) -> DataFrame:
    """Return each recoverable cell with its value and the pass and classification position that solved it."""
    solving_terms = solve_equations(store).filter(
        "solution.classific_no = classific_no"
    )
    return restore_cell_keys(solving_terms).selectExpr(
        *CELL_KEY,
        "solution.value AS recovered_value",
        "solution.round_no",
        "classific_no",
    )


def solve_equations(store: Store) -> DataFrame:
    """Return the null terms of equations whose cells are all stored, each with its ``solution``.

    For unsolved terms, ``solution`` is null and ``remainder`` is the equation's known total
    minus its known details.
    """
    # Equations that share a cell have the same base key, so one shuffle serves all windows of a stage.
    terms = _get_null_terms(store).repartition(*BASE_CELL_KEY)
    solved_dfs = []
    for pass_no in count(1):
        terms = _run_solver_pass(terms, pass_no)
        if pass_no % PASSES_PER_STAGE == 1:
            terms = stage_to_disk(terms, "equations")
            if terms.filter("n_unknown = 1").isEmpty():
                break
            solved_dfs.append(terms.filter("solution IS NOT NULL"))
            terms = terms.filter("solution IS NULL").repartition(*BASE_CELL_KEY)
    return reduce(DataFrame.unionByName, solved_dfs, terms)


def _get_null_terms(store: Store) -> DataFrame:
    candidates, _ = split_by_bloom_filter(
        store.cells, store.cells.filter("cell_value IS NULL").select(*BASE_CELL_KEY)
    )
    equation_window = Window.partitionBy(*EQUATION_KEY, SALT_COLUMN)
    terms = get_listed_terms(store.with_cells(candidates)).withColumns(
        {
            "is_stored": F.count("*").over(equation_window)
            == F.max("n_listed").over(equation_window) + 1,
            "n_unknown": F.count_if(F.isnull("cell_value")).over(equation_window),
            "remainder": _with_precision_headroom(
                F.sum(_signed_term("cell_value")).over(equation_window)
            ),
        }
    )
    return terms.filter("is_stored AND cell_value IS NULL").selectExpr(
        f"* EXCEPT (cell_value, n_listed, is_stored, {SALT_COLUMN})",
        "CAST(NULL AS struct<round_no: int, classific_no: int, value: decimal(38,9)>) AS solution",
    )


def _run_solver_pass(terms: DataFrame, pass_no: int) -> DataFrame:
    """Solve the equations with one unknown. If several solve a cell, use the lowest position's value."""
    cell_window = Window.partitionBy(*term_cell_key())
    equation_window = Window.partitionBy(*EQUATION_KEY)
    candidate = F.expr(f"""IF(solution IS NULL AND n_unknown = 1,
               struct({pass_no} AS round_no, classific_no,
                      IF(is_total, -remainder, remainder) AS value),
               NULL)""")
    newly_solved = F.when(
        F.col("solution.round_no") == pass_no, _signed_term("solution.value")
    )
    remainder = F.col("remainder") + _with_precision_headroom(
        F.sum(newly_solved).over(equation_window)
    )
    updated_terms = terms.withColumn(
        "solution", F.coalesce("solution", F.min(candidate).over(cell_window))
    )
    return updated_terms.withColumns(
        {
            "n_unknown": F.count_if(F.isnull("solution")).over(equation_window),
            "remainder": _with_precision_headroom(remainder),
        }
    )


def _signed_term(value_col: str) -> Column:
    return F.expr(f"IF(is_total, {value_col}, -{value_col})")


def _with_precision_headroom(amount: Column) -> Column:
    """Replace null with zero and reserve one digit of precision, so Spark's addition keeps the scale."""
    return F.zeroifnull(amount).cast("decimal(37,9)")
