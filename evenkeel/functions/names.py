"""Expressions for matching table names and parsing user-supplied name lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, split, transform, trim, upper

from evenkeel.functions.columns import any_of
from evenkeel.model import parse_names


def split_names(text: Column) -> Column:
    """Split a comma-separated list into trimmed, uppercase names, dropping blanks but keeping duplicates."""
    entries = transform(split(text, ","), lambda entry: upper(trim(entry)))
    return array_remove(entries, "")


def matches_mask(name: Column, patterns: str | Iterable[str]) -> Column:
    """Check if the whole name matches any LIKE pattern, ignoring case. `%` matches any text and `_` one character."""
    return any_of(
        upper(name).like(pattern.replace("\\", "\\\\"))
        for pattern in parse_names(patterns)
    )
