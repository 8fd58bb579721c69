"""The two sides of a logical table and the columns used to compare them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    UserDefinedType,
    VariantType,
)

from evenkeel.codes import Side


def is_comparable_type(data_type: DataType) -> bool:
    """Return whether Spark supports equality comparisons for the type."""
    match data_type:
        case ArrayType():
            return is_comparable_type(data_type.elementType)
        case StructType():
            return all(is_comparable_type(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType, NullType, UserDefinedType))


def is_unbounded_type(data_type: DataType) -> bool:
    """Return whether values of the type can be arbitrarily large."""
    return isinstance(
        data_type, (StringType, BinaryType, VariantType)
    ) or not isinstance(data_type, AtomicType)


def _to_upper_set(names: Iterable[str]) -> set[str]:
    return {name.upper() for name in names}


@dataclass(frozen=True, eq=False)
class Twin:
    """Two DataFrames that should contain the same rows. Columns match by name, ignoring case and order.

    key: join key columns; operators assume that the key is unique within each side.
    excluded: columns that are neither compared nor copied. Key columns cannot be excluded.
    large: long text or binary columns, which are kept out of shuffles and row images.
    primary_key: whether the key is known to be unique and non-null in the stored tables. If so, joins
        use plain equality, which sorts faster and lets bucketed sources skip the shuffle.
    """

    name: str
    a: DataFrame
    b: DataFrame
    key: tuple[str, ...]
    excluded: tuple[str, ...] = ()
    large: tuple[str, ...] = ()
    primary_key: bool = False

    @property
    def nullable_key(self) -> bool:
        """Whether joins on the key must be null-safe."""
        return not self.primary_key

    def rows(self, side: Side) -> DataFrame:
        return self.a if side is Side.A else self.b

    def fields(self, side: Side) -> dict[str, StructField]:
        """Return a side's schema fields, keyed by uppercase column name."""
        return {field.name.upper(): field for field in self.rows(side).schema}

    @cached_property
    def key_fields(self) -> list[StructField]:
        return [self.fields(Side.A)[name.upper()] for name in self.key]

    @cached_property
    def value_fields(self) -> list[StructField]:
        """The comparable fields present on both sides, in side A's order, without key and excluded columns."""
        candidates = self.fields(Side.B).keys() - _to_upper_set(
            (*self.key, *self.excluded)
        )
        return [
            f
            for name, f in self.fields(Side.A).items()
            if name in candidates and is_comparable_type(f.dataType)
        ]

    @property
    def values(self) -> list[str]:
        return [field.name for field in self.value_fields]

    @property
    def synced(self) -> list[str]:
        """The columns that are copied between the sides."""
        return [*self.key, *self.values]

    @property
    def large_values(self) -> list[str]:
        large_cols = _to_upper_set(self.large)
        return [name for name in self.values if name.upper() in large_cols]

    @property
    def small_values(self) -> list[str]:
        large_cols = _to_upper_set(self.large)
        return [name for name in self.values if name.upper() not in large_cols]
