"""Predicates that check whether a value can be stored unchanged under a column constraint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import char_length, extract, lit, octet_length
from pyspark.sql.types import DataType

from evenkeel.codes import Rule
from evenkeel.functions.columns import column
from evenkeel.model import Limit


def violates_limit(limit: Limit, stored_type: DataType) -> Column:
    """Return true for values that the constraint would reject or alter. Nulls only violate NOT_NULL."""
    value = column(limit.column)
    match limit.rule:
        case Rule.NOT_NULL:
            return value.isNull()
        case Rule.MAX_BYTES:
            return octet_length(value) > limit.bound
        case Rule.MAX_CHARS:
            return char_length(value) > limit.bound
        case Rule.WHOLE_SECONDS:
            return extract(lit("SECOND"), value) % 1 != 0
        case Rule.FITS_TYPE:
            return ~value.try_cast(limit.bound).try_cast(stored_type).eqNullSafe(value)
