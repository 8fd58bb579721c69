"""Small helpers for building expressions from column names that come from data or configuration."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit


def column(*path: str) -> Column:
    """Return the column at `path` (qualifier or struct first), quoting each part to allow special characters."""
    return col(".".join("`" + part.replace("`", "``") + "`" for part in path))


def columns(names: Iterable[str], *qualifier: str) -> list[Column]:
    return [column(*qualifier, name) for name in names]


def all_of(conditions: Iterable[Column]) -> Column:
    return _tree_reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return _tree_reduce(operator.or_, list(conditions) or [lit(False)])


def _tree_reduce(combine, conditions: list[Column]) -> Column:
    """Reduce as a balanced tree, because chaining a thousand conditions overflows the analyzer's stack."""
    if len(conditions) <= 2:
        return reduce(combine, conditions)
    middle = len(conditions) // 2
    return combine(
        _tree_reduce(combine, conditions[:middle]),
        _tree_reduce(combine, conditions[middle:]),
    )


def literal_columns(**values: object) -> list[Column]:
    """Return a literal column for each keyword argument, aliased to its name."""
    return [lit(value).alias(name) for name, value in values.items()]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def single_bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at position `bit_index & 63` set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
