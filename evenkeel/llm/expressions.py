"""Shared column expressions for strings and arrays."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to `count` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))
