"""Lossless reading and writing of file-based table extracts."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import base64, coalesce, raise_error, unbase64
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from evenkeel.errors import InvalidParameter
from evenkeel.frames import as_struct
from evenkeel.functions.columns import column
from evenkeel.functions.digests import LOSSLESS_JSON, TIME_FORMATS

TEXT_FORMATS = ("csv", "json")
FORMATS = ("parquet", "orc", *TEXT_FORMATS)

# RFC 4180 quoting. An unquoted empty field is null and a quoted one is an empty string; binary is Base64-encoded.
_CSV = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable and each is read by a single task, so cap their size.
_ROWS_PER_CSV_FILE = 1_000_000


@dataclass(frozen=True)
class Extract:
    """A file-based extract of a table.

    schema: column definitions in DDL, required for text formats.
    required: non-nullable columns, such as the key.
    tag_column, tag: the discriminator column and value that select this side's rows when a feed contains both sides.
    delivery_id: the sender's ID for this delivery. If set, change detection relies on it alone.
    """

    path: str
    format: str = "parquet"
    schema: str | None = None
    required: tuple[str, ...] = ()
    tag_column: str | None = None
    tag: str | None = None
    delivery_id: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "required", tuple(self.required))
        if self.format not in FORMATS:
            raise InvalidParameter(
                f"format must be one of {', '.join(FORMATS)}, got {self.format!r}"
            )
        if self.format in TEXT_FORMATS and not self.schema:
            raise InvalidParameter(
                f"the {self.format} extract {self.path} needs a declared schema"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the extract. A malformed record fails the job, since skipping it would look like a missing row."""
        df = (
            self._read_csv(spark)
            if self.format == "csv"
            else self._load(spark, self.schema)
        )
        if self.tag_column:
            df = df.filter(column(self.tag_column) == self.tag).drop(self.tag_column)
        for name in self.required:
            missing_value_error = raise_error(
                f"malformed record in {self.path}: {name} is missing"
            )
            df = df.withColumn(name, coalesce(column(name), missing_value_error))
        return df

    def _load(
        self, spark: SparkSession, schema: StructType | str | None, **options: str
    ) -> DataFrame:
        return spark.read.load(
            self.path, self.format, schema, mode="FAILFAST", timeZone="UTC", **options
        )

    def _read_csv(self, spark: SparkSession) -> DataFrame:
        schema = as_struct(self.schema)
        binary_columns = _get_binary_columns(schema)
        read_schema = StructType(
            [
                StructField(f.name, StringType()) if f.name in binary_columns else f
                for f in schema
            ]
        )
        # The reader converts any field equal to nullValue to null, so use a sentinel that does not occur in the data.
        options = {
            "nullValue": uuid.uuid4().hex,
            "multiLine": "true",
            "enforceSchema": "false",
            **_CSV,
        }
        df = self._load(spark, read_schema, **options)
        return df.withColumns({name: unbase64(column(name)) for name in binary_columns})


def write_extract(
    rows: DataFrame, path: str, file_format: str, required: tuple[str, ...] = ()
) -> Extract:
    """Write rows to a new folder and return the extract that reads them back unchanged."""
    extract = Extract(path, file_format, rows.schema.toNullable().toDDL(), required)
    options = LOSSLESS_JSON if file_format == "json" else {}
    if file_format == "csv":
        rows = rows.withColumns(
            {name: base64(column(name)) for name in _get_binary_columns(rows.schema)}
        )
        options = {**_CSV, **TIME_FORMATS, "maxRecordsPerFile": _ROWS_PER_CSV_FILE}
    rows.write.save(path, file_format, **options)
    return extract


def _get_binary_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, BinaryType)]
