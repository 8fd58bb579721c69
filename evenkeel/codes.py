"""Enums used in the configuration and the audit trail. Members are stored by name."""

from __future__ import annotations

from enum import StrEnum, auto

from evenkeel.errors import InvalidParameter


class Code(StrEnum):
    """String enum whose values equal the member names. Unknown values raise `InvalidParameter`."""

    @staticmethod
    def _generate_next_value_(name, start, count, last_values):
        return name

    @classmethod
    def _missing_(cls, value):
        raise InvalidParameter(
            f"{value!r} is not a valid {cls.__name__}; expected one of {', '.join(cls)}"
        )


class Side(Code):
    A = auto()
    B = auto()

    @property
    def other(self) -> Side:
        return Side.B if self is Side.A else Side.A


class Direction(Code):
    BIDIRECTIONAL = auto()
    A_TO_B = auto()
    B_TO_A = auto()
    DISABLED = auto()


class Mode(Code):
    """Write operations that a sync applies."""

    INSERT = auto()
    UPDATE = auto()
    INSERT_UPDATE = auto()


class Strategy(Code):
    """Conflict resolution strategy for rows that differ in a bidirectional sync."""

    SOURCE_A_WINS = auto()
    SOURCE_B_WINS = auto()
    ERROR_ON_CONFLICT = auto()


# Logged instead of a strategy when the direction of a one-way sync determines the winning side.
DIRECTION_FORCED = "DIRECTION_FORCED"


class DiffType(Code):
    """Row diff type. Comparison produces the first three; the policy maps conflict candidates to the rest."""

    INSERT_TO_A = auto()
    INSERT_TO_B = auto()
    CONFLICT_CANDIDATE = auto()
    UPDATE_TO_A = auto()
    UPDATE_TO_B = auto()
    CONFLICT = auto()

    @classmethod
    def insert_to(cls, side: Side) -> DiffType:
        return cls(f"INSERT_TO_{side}")

    @classmethod
    def update_to(cls, side: Side) -> DiffType:
        return cls(f"UPDATE_TO_{side}")


class RunType(Code):
    SYNC_ALL = auto()
    SYNC_TABLE = auto()
    SYNC_TABLES = auto()


class ErrorMode(Code):
    """Whether a run continues after a table fails."""

    CONTINUE = auto()
    STOP = auto()


class Status(Code):
    """Outcome of a run or a table. PARTIAL applies to runs only, EXCLUDED to tables only."""

    IN_PROGRESS = auto()
    SUCCESS = auto()
    SUCCESS_WITH_CONFLICTS = auto()
    PARTIAL = auto()
    FAILED = auto()
    EXCLUDED = auto()


class Severity(Code):
    BLOCKING = auto()
    WARNING = auto()


class IssueType(Code):
    MISSING_IN_A = auto()
    MISSING_IN_B = auto()
    PK_MISSING = auto()
    PK_MISMATCH = auto()
    KEY_NOT_UNIQUE = auto()
    KEY_COLUMN_EXCLUDED = auto()
    UNSUPPORTED_TYPE = auto()
    TYPE_MISMATCH = auto()
    LENGTH_MISMATCH = auto()
    NULLABLE_MISMATCH = auto()
    TABLE_CREATED_IN_B = auto()
    SIDE_SUPERSEDED = auto()
    FK_PARENT_ENROLLED = auto()
    FK_PARENT_DISABLED = auto()
    FK_CYCLE_DEFERRABLE = auto()
    FK_CYCLE_HANDLED_BY_DISABLE = auto()
    FK_CYCLE_NOT_DEFERRABLE = auto()
    PARENT_BACKFILLED = auto()
    PARENT_BACKFILL_FAILED = auto()
    FK_CHILD_RETRIED = auto()
    FK_REPAIR_FAILED = auto()


class CycleHandling(Code):
    """How to handle tables in a non-deferrable foreign-key cycle."""

    DISABLE_FK = auto()
    BLOCK = auto()


class Backfill(Code):
    """Depth to which missing parent rows are backfilled before new child rows are written to side B."""

    NONE = auto()
    PARENTS = auto()
    LINEAGE = auto()


class RepeatedKeys(Code):
    """Whether a duplicate key blocks the whole table or only the affected rows."""

    BLOCK = auto()
    SET_ASIDE = auto()


class Rule(Code):
    """Types of column constraint imposed by a target."""

    MAX_BYTES = auto()
    MAX_CHARS = auto()
    NOT_NULL = auto()
    FITS_TYPE = auto()
    WHOLE_SECONDS = auto()
