"""Canonical serialization and hashing of values, keys and rows.

There are two encodings. The *portable* encoding is simple enough to reproduce in any database, but it
cannot distinguish null from the string `<NULL>` and does not escape separators within values. The
*exact* encoding is unambiguous and is the only one used for comparisons.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    rpad,
    rtrim,
    sha2,
    substring_index,
    to_char,
    to_json,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from evenkeel.functions.columns import column
from evenkeel.functions.times import to_utc_ntz

# Null placeholder and field separator for the portable encoding.
NULL_MARKER = "<NULL>"
SEPARATOR = "~~"

# Without these formats, the JSON and CSV writers truncate timestamps to milliseconds.
TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
LOSSLESS_JSON = {**TIME_FORMATS, "ignoreNullFields": "false"}


def sha256_hex(value: Column) -> Column:
    """Return the uppercase hex SHA-256 of a binary value or UTF-8 string. Nulls are preserved."""
    return F.hex(unhex(sha2(value, 256)))


def canonical_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string independent of locale and session time zone. Nulls are preserved.

    Numbers omit redundant zeros (`100`, `-.5`), timestamps have nine fractional digits, and bytes are hex-encoded.
    """
    match data_type:
        case DecimalType():
            return _format_decimal(value, data_type)
        case FloatType() | DoubleType():
            return _format_float(value)
        case TimestampNTZType():
            return _format_timestamp(value)
        case TimestampType():
            return concat(_format_timestamp(to_utc_ntz(value)), lit(" +00:00"))
        case BinaryType():
            return F.hex(value)
        case ArrayType() | StructType():
            return to_json(value, LOSSLESS_JSON)
    return value.cast("string")


def _format_decimal(value: Column, data_type: DecimalType) -> Column:
    if data_type.scale == 0:
        return value.cast("string")
    digits = F.abs(value).cast("string")
    if data_type.scale > 6:
        # With ANSI mode off, the cast uses scientific notation for very small values.
        pattern = (
            f"{'9' * (data_type.precision - data_type.scale)}.{'0' * data_type.scale}"
        )
        digits = trim(to_char(F.abs(value), lit(pattern)))
    trimmed = rtrim(trim(digits, lit("0")), lit("."))
    return (
        when(value > 0, trimmed)
        .when(value < 0, concat(lit("-"), trimmed))
        .when(value == 0, "0")
    )


def _format_float(value: Column) -> Column:
    """Format a float, normalizing negative zero to `0` because the two compare equal."""
    return when(value == 0, "0").otherwise(
        regexp_replace(value.cast("string"), r"\.0$|(?<!\d)0(?=\.)", "")
    )


def _format_timestamp(timestamp: Column) -> Column:
    """Pad to nine fractional digits, since the cast drops trailing zeros and, for whole seconds, the decimal point."""
    with_fraction = substring_index(concat(timestamp.cast("string"), lit(".")), ".", 2)
    return rpad(with_fraction, len("2025-01-01 00:00:00.000000000"), "0")


def to_canonical_string(
    fields: Sequence[StructField], *qualifier: str, large: Collection[str] = ()
) -> Column:
    """Concatenate the fields' canonical text, delimited by `SEPARATOR`.

    If any `large` columns are given, the string also starts with a separator, and large binary values
    are replaced by their digests.
    """

    def format_field(field: StructField) -> Column:
        value = column(*qualifier, field.name)
        is_large_binary = field.name in large and isinstance(field.dataType, BinaryType)
        text = (
            sha256_hex(value)
            if is_large_binary
            else canonical_text(value, field.dataType)
        )
        return coalesce(text, lit(NULL_MARKER))

    prefix = [lit("")] if large else []
    return concat_ws(SEPARATOR, *prefix, *map(format_field, fields))


def key_hash(key_fields: Sequence[StructField], *qualifier: str) -> Column:
    """Return the key hash that identifies a row in the audit trail."""
    return sha256_hex(to_canonical_string(key_fields, *qualifier))


def exact_digest(fields: Sequence[StructField], *qualifier: str) -> Column:
    """Return a 32-byte digest that matches if and only if all fields match, including nested values."""
    parts = (
        _serialize_exact(column(*qualifier, field.name), field.dataType)
        for field in fields
    )
    return unhex(sha2(concat_ws("", *parts), 256))


def fast_hash(fields: Sequence[StructField]) -> Column:
    """Return a 64-bit hash of the fields.

    Plain `xxhash64` ignores nulls and nesting boundaries, so it would miss a value shifted to an adjacent field.
    """

    def get_hash_inputs(field: StructField) -> tuple[Column, Column]:
        value = column(field.name)
        is_nested = isinstance(field.dataType, (ArrayType, StructType))
        return value.isNull(), (
            _serialize_exact(value, field.dataType) if is_nested else value
        )

    return xxhash64(*(part for field in fields for part in get_hash_inputs(field)))


def _serialize_exact(value: Column, data_type: DataType) -> Column:
    """Serialize to a self-delimiting string: null is `-`, nested values are bracketed, scalars are length-prefixed."""
    match data_type:
        case ArrayType():
            elements = transform(
                value, lambda element: _serialize_exact(element, data_type.elementType)
            )
            serialized = concat(lit("["), array_join(elements, ""), lit("]"))
        case StructType():
            field_values = (
                _serialize_exact(value.getField(field.name), field.dataType)
                for field in data_type
            )
            serialized = when(
                value.isNotNull(), concat(lit("["), *field_values, lit("]"))
            )
        case _:
            use_cast = isinstance(data_type, (BinaryType, TimestampNTZType))
            text = (
                value.cast("string") if use_cast else canonical_text(value, data_type)
            )
            serialized = concat(octet_length(text).cast("string"), lit(":"), text)
    return coalesce(serialized, lit("-"))
