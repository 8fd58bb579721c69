"""User-facing configuration models: table specs, per-table sync policies and run options."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from evenkeel.codes import (
    DIRECTION_FORCED,
    Backfill,
    CycleHandling,
    Direction,
    Mode,
    RepeatedKeys,
    Rule,
    Side,
    Strategy,
)
from evenkeel.errors import InvalidParameter

# Applications set these columns on every write, so differences in them are not meaningful.
AUDIT_COLUMNS = (
    "DATE_CREATE",
    "DATE_MODIF",
    "USER_MODIF",
    "DATE_CREATION",
    "CREATED_DATE",
    "UPDATED_DATE",
)

# `updated_by` values for automatically generated configuration rows.
AUTO_DISCOVERY = "AUTO_DISCOVERY"
AUTO_FK_LINEAGE = "AUTO_FK_LINEAGE"


def parse_names(names: str | Iterable[str]) -> tuple[str, ...]:
    """Parse a comma-separated string or an iterable into trimmed, upper-case names, dropping blanks and duplicates."""
    entries = names.split(",") if isinstance(names, str) else names
    cleaned = (entry.strip().upper() for entry in entries)
    return tuple(dict.fromkeys(name for name in cleaned if name))


def table_name(name: str) -> str:
    """Normalise a table name to its stored form: trimmed and upper-case."""
    if not name or not name.strip():
        raise InvalidParameter("a table name must not be blank")
    return name.strip().upper()


def _to_column_tuple(names: str | Iterable[str]) -> tuple[str, ...]:
    return (names,) if isinstance(names, str) else tuple(names)


def _convert_fields(instance: object, **converters: Callable) -> None:
    """Validate and normalise fields of a frozen dataclass, so that plain strings and lists are accepted."""
    for name, converter in converters.items():
        object.__setattr__(instance, name, converter(getattr(instance, name)))


@dataclass(frozen=True)
class ForeignKey:
    """Child table columns that reference the key of `parent`, listed in the parent's key order."""

    columns: tuple[str, ...]
    parent: str
    deferrable: bool = False

    def __post_init__(self) -> None:
        _convert_fields(self, columns=_to_column_tuple, parent=table_name)

    @property
    def label(self) -> str:
        return ",".join(self.columns).upper()


@dataclass(frozen=True)
class Limit:
    """A column constraint. `bound` is a length for MAX_* rules and a Spark type for FITS_TYPE."""

    column: str
    rule: Rule
    bound: int | str | None = None

    def __post_init__(self) -> None:
        _convert_fields(self, rule=Rule)
        if (self.bound is None) != (self.rule in (Rule.NOT_NULL, Rule.WHOLE_SECONDS)):
            raise InvalidParameter(
                f"rule {self.rule} does not go with the bound {self.bound!r}"
            )

    def __str__(self) -> str:
        return f"{self.column.upper()} {self.rule}" + (
            "" if self.bound is None else f" {self.bound}"
        )


@dataclass(frozen=True)
class TableSpec:
    """Table metadata that data files do not store: the key, foreign keys and each side's column constraints.

    `large_columns` lists long text and binary columns. They are compared by digest and omitted from
    logged row images. `fingerprint_by` is a SQL expression over compared columns, such as
    `to_date(placed_at)`; when set, a run skips groups of rows whose fingerprints match. `key_b` is the key
    declared on side B, if known; a mismatch with `key` blocks the table.
    """

    name: str
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    large_columns: tuple[str, ...] = ()
    limits_a: tuple[Limit, ...] = ()
    limits_b: tuple[Limit, ...] = ()
    fingerprint_by: str | None = None
    key_b: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _convert_fields(
            self,
            name=table_name,
            key=_to_column_tuple,
            key_b=_to_column_tuple,
            large_columns=_to_column_tuple,
        )
        _convert_fields(self, foreign_keys=tuple, limits_a=tuple, limits_b=tuple)

    @property
    def parents(self) -> set[str]:
        """Names of the tables this table references, excluding itself."""
        return {foreign_key.parent for foreign_key in self.foreign_keys} - {self.name}

    def limits(self, side: Side) -> tuple[Limit, ...]:
        return self.limits_a if side is Side.A else self.limits_b


@dataclass(frozen=True)
class Policy:
    """Sync policy that maps a table's differences to inserts and updates. Rows are never deleted."""

    direction: Direction = Direction.BIDIRECTIONAL
    mode: Mode = Mode.INSERT_UPDATE
    strategy: Strategy = Strategy.ERROR_ON_CONFLICT

    def __post_init__(self) -> None:
        _convert_fields(self, direction=Direction, mode=Mode, strategy=Strategy)

    @property
    def two_way(self) -> bool:
        return self.direction is Direction.BIDIRECTIONAL

    @property
    def resolution(self) -> str:
        """The resolution reason logged for each conflicting row."""
        return self.strategy if self.two_way else DIRECTION_FORCED

    @property
    def winner(self) -> Side | None:
        """The side that takes precedence in a conflict, or None if manual resolution is required."""
        if self.two_way:
            return {Strategy.SOURCE_A_WINS: Side.A, Strategy.SOURCE_B_WINS: Side.B}.get(
                self.strategy
            )
        return {Direction.A_TO_B: Side.A, Direction.B_TO_A: Side.B}.get(self.direction)

    def inserts_into(self, side: Side) -> bool:
        return self.mode is not Mode.UPDATE and (
            self.two_way or self.winner is side.other
        )

    def updates(self, side: Side) -> bool:
        return self.mode is not Mode.INSERT and self.winner is side.other


@dataclass(frozen=True)
class TableConfig:
    """The operator's settings for a table.

    `excluded_columns` are neither compared nor written. `key_columns` is the fallback key for a table that
    declares none. Groups of tables with a lower mean `priority` run first.
    """

    policy: Policy = Policy()
    enabled: bool = True
    priority: int = 100
    excluded_columns: tuple[str, ...] = ()
    key_columns: tuple[str, ...] = ()
    updated_by: str = "OPERATOR"

    def __post_init__(self) -> None:
        _convert_fields(self, excluded_columns=parse_names, key_columns=parse_names)
        if self.priority <= 0:
            raise InvalidParameter(f"priority must be positive, got {self.priority}")

    @property
    def active(self) -> bool:
        return self.enabled and self.policy.direction is not Direction.DISABLED


# Conservative defaults for bulk-registered tables: insert missing rows on both sides and never overwrite.
BACKFILL_CONFIG = TableConfig(
    Policy(mode=Mode.INSERT), priority=10, excluded_columns=AUDIT_COLUMNS
)


@dataclass(frozen=True)
class RunOptions:
    """Options that apply to every table in a run.

    auto_configure: register unconfigured ancestors and, if the configuration is empty, tables found on both sides.
    create_missing_table: create a table missing from side B instead of excluding it.
    backfill: copy the parent rows required by new child rows to side B.
    verify_foreign_keys: do not publish a group whose writes introduce new orphan rows.
    cycle_handling: run or exclude groups with a non-deferrable foreign key cycle.
    repeated_keys: exclude a table with duplicate keys, or skip only those keys.
    trust_declared_keys: skip the uniqueness scan for declared keys; use when the sources enforce them.
    """

    auto_configure: bool = True
    create_missing_table: bool = False
    backfill: Backfill = Backfill.NONE
    verify_foreign_keys: bool = False
    cycle_handling: CycleHandling = CycleHandling.DISABLE_FK
    repeated_keys: RepeatedKeys = RepeatedKeys.BLOCK
    trust_declared_keys: bool = False

    def __post_init__(self) -> None:
        _convert_fields(
            self,
            backfill=Backfill,
            cycle_handling=CycleHandling,
            repeated_keys=RepeatedKeys,
        )
        for name in (
            "auto_configure",
            "create_missing_table",
            "verify_foreign_keys",
            "trust_declared_keys",
        ):
            if not isinstance(getattr(self, name), bool):
                raise InvalidParameter(
                    f"{name} must be true or false, got {getattr(self, name)!r}"
                )
