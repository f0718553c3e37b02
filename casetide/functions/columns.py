"""General helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*col_names: str) -> Column:
    """Return whether all the given columns are non-null."""
    return all_of(F.col(col_name).isNotNull() for col_name in col_names)


def indicator(condition: Column) -> Column:
    """Return 1.0 if the condition is true and 0.0 if it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def first_matching_condition_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none is true."""
    return F.coalesce(
        *(F.when(cond, name) for name, cond in conditions.items()), F.lit(otherwise)
    )


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a small literal ``mapping``, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    entries = (F.lit(item) for pair in mapping.items() for item in pair)
    return F.try_element_at(F.create_map(*entries), key)


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a count column over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(col_name))), F.lit(0))


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, regardless of how many downstream filters reference it.

    Predicate pushdown inlines a projected expression into each filter, which repeats expensive
    parsing. A generator blocks the pushdown, even if it yields only one row.
    """
    return F.explode(F.array(expr))


def expand_struct_once(struct_col: Column) -> Column:
    """Like `evaluate_once`, but expand a struct into columns. A null struct yields nulls."""
    return F.inline(F.array(struct_col))
