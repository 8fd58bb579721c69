"""Format readable keys and JSON row images for the conflict log, and parse stored images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructField

from evenkeel.functions.columns import column
from evenkeel.functions.digests import LOSSLESS_JSON, NULL_MARKER, canonical_text

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_NUMBER_MEMBER = r"(:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def format_key(key_fields: Sequence[StructField], *qualifier: str) -> Column:
    """Format a key for display, e.g. `ORDER_ID=7, LINE_NO=2`."""

    def format_field(field: StructField) -> Column:
        text = canonical_text(column(*qualifier, field.name), field.dataType)
        return concat(lit(f"{field.name.upper()}="), coalesce(text, lit(NULL_MARKER)))

    return concat_ws(", ", *map(format_field, key_fields))


def row_image(column_names: Sequence[str], *qualifier: str) -> Column:
    """Serialize columns to a JSON object with uppercase keys, explicit nulls, and lossless numbers and timestamps."""
    fields = [column(*qualifier, name).alias(name.upper()) for name in column_names]
    return to_json(struct(*fields), LOSSLESS_JSON)


def parse_image(image: Column) -> Column:
    """Parse a row image into a map of field name to exact text, or null if it is not a single complete JSON object.

    `from_json` parses numbers as doubles and ignores content after the first value. To preserve precision
    and detect trailing content, quote the numbers and parse the image as the first of two array elements.
    """
    quoted_json = regexp_replace(
        image, f"{_JSON_STRING}|{_JSON_NUMBER_MEMBER}", '$2"$1$3"'
    )
    pair = from_json(
        concat(lit("["), quoted_json, lit(",{}]")),
        "array<map<string,string>>",
        _STRICT_JSON,
    )
    # Bind the pair to a lambda variable so Spark does not re-parse the image for each reference.
    return transform(
        array(pair), lambda parsed: when(size(parsed) == 2, get(parsed, 0))
    )[0]
