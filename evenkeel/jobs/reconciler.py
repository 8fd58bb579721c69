"""Entry point for configuring, validating and reconciling tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame

from evenkeel.codes import ErrorMode, Mode, RunType, Side, Status
from evenkeel.errors import IncompatibleTable, InvalidParameter, TableNotConfigured
from evenkeel.frames import from_records
from evenkeel.history.trail import SYNC_CONFIG
from evenkeel.jobs.admission import (
    check_with_evidence,
    check_declared_schemas,
    merged_issues,
)
from evenkeel.jobs.checks import CheckResult, store_check
from evenkeel.jobs.record import RunRecord, RunRequest
from evenkeel.jobs.registration import store_settings
from evenkeel.jobs.run import Run
from evenkeel.jobs.scope import Scope, with_ancestors
from evenkeel.jobs.sides import Sides, Source
from evenkeel.model import (
    AUTO_DISCOVERY,
    RunOptions,
    TableConfig,
    TableSpec,
    parse_names,
    table_name,
)
from evenkeel.operators.compatibility import get_blocking_issues
from evenkeel.operators.volumes import count_table_rows, volumes
from evenkeel.plans.configuration import get_table_configs, with_registered_tables
from evenkeel.session import run_in_parallel
from evenkeel.sources.catalog import TableGroup, discover
from evenkeel.sources.warehouse import Warehouse
from evenkeel.twin import Twin

_OPTIONS_METADATA_KEY = "run_options"


class Reconciler:
    """Reconciles table pairs, storing configuration, results and history in a warehouse.

    `side_a` and `side_b` map table names to sources. Extracts are never modified and can be omitted
    once a real (non-dry) run has recorded them. Catalog tables and remote tables are updated in place
    and must always be provided. If `dictionary` holds the data dictionary for both sides, every run and
    check first compares the declared schemas and excludes tables with blocking issues.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Iterable[TableSpec] = (),
        side_a: Mapping[str, Source] | None = None,
        side_b: Mapping[str, Source] | None = None,
        dictionary: DataFrame | None = None,
    ):
        self.warehouse = warehouse
        self._sides = Sides(tables, side_a or {}, side_b or {}, dictionary)

    @classmethod
    def between(
        cls, warehouse: Warehouse, side_a: TableGroup, side_b: TableGroup
    ) -> Reconciler:
        """Create a reconciler for the tables discovered in two catalog schemas or directories, using their declared keys."""
        return cls(warehouse, *discover(warehouse.spark, side_a, side_b))

    def table_names(self) -> list[str]:
        return self._sides.names(self.warehouse)

    def sides_with(self, name: str) -> list[Side]:
        """Return the sides on which the table exists."""
        return [side for side in Side if self._sides.exists(self.warehouse, name, side)]

    def shared_tables(self) -> list[str]:
        return [
            name
            for name in self.table_names()
            if len(self.sides_with(name)) == len(Side)
        ]

    def read(self, name: str, side: Side | str) -> DataFrame:
        """Read a table's committed rows from one side."""
        return self._sides.read(self.warehouse, table_name(name), Side(side))

    def twin(self, name: str, config: TableConfig = TableConfig()) -> Twin:
        """Return the committed data from both sides as a `Twin`, for use with the operators."""
        return self._sides.twin(self.warehouse, table_name(name), config)

    def twins(self, names: Iterable[str]) -> list[Twin]:
        return run_in_parallel(
            self.warehouse.spark, [partial(self.twin, name) for name in names]
        )

    def volumes(self, names: Iterable[str]) -> DataFrame:
        """Return each table's committed row counts on both sides, their difference and the comparison result."""
        return volumes(count_table_rows(self.warehouse.spark, self.twins(names)))

    @property
    def options(self) -> RunOptions:
        """The stored default options, used by runs that do not specify their own."""
        return RunOptions(**self.warehouse.note(_OPTIONS_METADATA_KEY, {}))

    def set_options(self, options: RunOptions) -> None:
        with self.warehouse.draft() as txn:
            txn.set_note(_OPTIONS_METADATA_KEY, asdict(options))

    def settings(self, names: Iterable[str] = ()) -> dict[str, TableConfig]:
        """Return the stored configuration for the known tables and any additional `names`."""
        if not self.warehouse.has(SYNC_CONFIG.name):
            return {}
        return get_table_configs(
            SYNC_CONFIG.read(self.warehouse), {*self.table_names(), *names}
        )

    def configure(self, settings: Mapping[str, TableConfig]) -> None:
        """Upsert the configuration for the given tables."""
        with self.warehouse.draft() as txn:
            store_settings(
                txn, {table_name(name): config for name, config in settings.items()}
            )

    def register(self, names: Iterable[str], profile: TableConfig) -> None:
        """Register unconfigured tables with `profile`. For configured tables, only add its excluded columns."""
        records = [
            {"table_name": twin.name, "column_names": list(twin.fields(Side.A))}
            for twin in self.twins(names)
        ]
        tables = from_records(
            self.warehouse.spark,
            records,
            "table_name string, column_names array<string>",
        )
        with self.warehouse.draft() as txn:
            SYNC_CONFIG.replace(
                txn, with_registered_tables(SYNC_CONFIG.read(txn), tables, profile)
            )

    def check(self, names: str | Iterable[str] | None = None) -> CheckResult:
        """Validate stored table pairs (all by default) and report each issue with its affected row count."""
        names = self.table_names() if names is None else parse_names(names)
        stored_configs = self.settings(names)
        configs = {name: stored_configs.get(name, TableConfig()) for name in names}
        self._sides.refresh()
        check_table = partial(check_with_evidence, self.warehouse, self._sides)
        data_issues = run_in_parallel(
            self.warehouse.spark,
            [partial(check_table, *item) for item in configs.items()],
        )
        issues_per_table = map(
            merged_issues,
            data_issues,
            check_declared_schemas(self._sides, configs).values(),
        )
        return store_check(
            self.warehouse, [issue for issues in issues_per_table for issue in issues]
        )

    def sync_all(
        self,
        *,
        dry_run: bool = False,
        error_mode: ErrorMode | str = ErrorMode.CONTINUE,
        sync_mode: Mode | str | None = None,
        options: RunOptions | None = None,
    ) -> RunRecord:
        """Sync every active table. If the configuration is empty, first register all tables present on both sides."""
        return self.prepare(
            dry_run=dry_run, error_mode=error_mode, sync_mode=sync_mode, options=options
        ).finish()

    def sync_tables(
        self,
        names: str | Iterable[str],
        *,
        dry_run: bool = False,
        error_mode: ErrorMode | str = ErrorMode.CONTINUE,
        sync_mode: Mode | str | None = None,
        options: RunOptions | None = None,
    ) -> RunRecord:
        """Sync the named tables, which must be active, together with all their ancestors."""
        run = self.prepare(
            names or (),
            dry_run=dry_run,
            error_mode=error_mode,
            sync_mode=sync_mode,
            options=options,
        )
        return run.finish()

    def sync_table(
        self,
        name: str,
        *,
        dry_run: bool = False,
        sync_mode: Mode | str | None = None,
        options: RunOptions | None = None,
    ) -> RunRecord:
        """Sync one active table without its ancestors. Blocking issues are logged, then raised as `IncompatibleTable`."""
        request = self._request(
            RunType.SYNC_TABLE, [name], dry_run, ErrorMode.STOP, sync_mode, options
        )
        run = Run(
            self.warehouse, self._sides, request, self._requested_scope(request)
        ).finish()
        if all(outcome.status is Status.EXCLUDED for outcome in run.outcomes.values()):
            raise IncompatibleTable(
                f"run {run.run_id} is blocked by "
                + ", ".join(map(str, get_blocking_issues(run.issues)))
            )
        return run

    def prepare(
        self,
        names: str | Iterable[str] | None = None,
        *,
        dry_run: bool = False,
        error_mode: ErrorMode | str = ErrorMode.CONTINUE,
        sync_mode: Mode | str | None = None,
        options: RunOptions | None = None,
    ) -> Run:
        """Validate a run of the named tables (all by default) and return it unstarted for step-by-step execution."""
        run_type = RunType.SYNC_ALL if names is None else RunType.SYNC_TABLES
        request = self._request(
            run_type, names or (), dry_run, error_mode, sync_mode, options
        )
        scope = (
            self._whole_scope(request)
            if names is None
            else self._requested_scope(request)
        )
        scope = with_ancestors(
            scope, self._sides.spec, enrol=request.options.auto_configure
        )
        if names is None:
            scope = replace(
                scope,
                names=[name for name in scope.names if scope.settings[name].active],
            )
        return Run(self.warehouse, self._sides, request, scope)

    def _request(
        self,
        run_type: RunType,
        names: str | Iterable[str],
        dry_run: bool,
        error_mode: ErrorMode | str,
        sync_mode: Mode | str | None,
        options: RunOptions | None,
    ) -> RunRequest:
        if not isinstance(dry_run, bool):
            raise InvalidParameter(f"dry_run must be true or false, got {dry_run!r}")
        mode = None if sync_mode is None else Mode(sync_mode)
        return RunRequest(
            run_type,
            parse_names(names),
            dry_run,
            ErrorMode(error_mode),
            mode,
            options or self.options,
        )

    def _requested_scope(self, request: RunRequest) -> Scope:
        if not request.requested:
            raise InvalidParameter("the list of tables is empty")
        configs = self.settings(request.requested)
        if invalid_names := [
            name
            for name in request.requested
            if name not in configs or not configs[name].active
        ]:
            raise TableNotConfigured(
                f"not configured or not active: {', '.join(invalid_names)}"
            )
        return Scope(list(request.requested), configs)

    def _whole_scope(self, request: RunRequest) -> Scope:
        configs = self.settings()
        if (
            not configs
            and request.options.auto_configure
            and SYNC_CONFIG.read(self.warehouse).isEmpty()
        ):
            discovered = dict.fromkeys(
                self.shared_tables(), TableConfig(updated_by=AUTO_DISCOVERY)
            )
            return Scope(list(discovered), discovered, discovered)
        return Scope(
            [name for name, config in configs.items() if config.active], configs
        )
