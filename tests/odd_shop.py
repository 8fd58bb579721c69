"""A small, synthetic version of the shop dataset for edge-case testing.

Every value is drawn from a small pool of near-identical, extreme and boundary values, so ties, nulls, cycles
and orphaned foreign keys are common.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from evenkeel.codes import DIRECTION_FORCED, Direction, Mode, RunType, Strategy
from evenkeel.operators.resolve import WRITE_COUNTERS
from tests.support import data_dir

TEXTS = ["", " ", "<NULL>", "NULL", "a", "A", "a ", "a~~", "~~a"]
TEXTS += ["\u00e9", "e\u0301", "\u00e9" * 11, 'q"\\,\r\n', "\U0001f600"]
IDS = [-(2**63), -1, *range(20), 2**31, 2**63 - 1]
MONEY = [
    Decimal(text)
    for text in ("0", "-0.5", "0.01", "100", "9999.99", "-10000", "99999999.99")
]
TIMES = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 3, 9, 2, 30, 0, 250),
    datetime(2025, 3, 9, 3, 30, 0, 250),
    datetime(2025, 10, 3),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 31, 12),
]
NAMES = [
    *(f"T{n}" for n in range(24)),
    "t1",
    "T1 ",
    "",
    "CATALOG",
    "AUTHORS",
    "\uff21",
    "\U0001f600",
]
COLUMNS = ["ID", "id", "CODE", "BODY", "CREATED_DATE", "DATE_MODIF"]
ROW_IMAGES = [
    '{"A":1,"B":"x"}',
    '{ "B":"\\u0078", "A":1 }',
    '{"A":2,"a":null}',
    '{"B":"null"}',
    "{}",
    '{"A":1',
    "[]",
    "",
]


def write_edge_case_shop(output_dir: Path, seed: int) -> str:
    for name, rows in _TableGenerator(seed).all().items():
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _with_nulls(values: Iterable) -> list:
    values = list(values)
    return values + [None] * (1 + len(values) // 5)


class _TableGenerator:
    def __init__(self, seed: int):
        self.chance = random.Random(seed)

    def row(self, choices: Mapping[str, list], **overrides) -> dict:
        return {
            **{name: self.chance.choice(values) for name, values in choices.items()},
            **overrides,
        }

    def some(self, values: Iterable, fraction: float) -> list:
        sampled = [value for value in values if self.chance.random() < fraction]
        return self.chance.sample(sampled, len(sampled))

    def drifted(self, row: dict, choices: Mapping[str, list]) -> dict:
        return {
            **row,
            **self.row({name: choices[name] for name in self.some(choices, 0.15)}),
        }

    def twin(
        self, name: str, keys: Iterable[dict], choices: Mapping[str, list]
    ) -> dict[str, list]:
        rows = [self.row(choices, **key) for key in keys]
        side_a = self.some(rows, 0.85)
        side_b = [self.drifted(row, choices) for row in self.some(rows, 0.55)]
        return {f"{name}_a": side_a, f"{name}_b": side_b}

    def all(self) -> dict[str, list]:
        return {**self.twins(), **self.metadata(), **self.history()}

    def twins(self) -> dict[str, list]:
        texts, ids, amounts, timestamps = map(_with_nulls, (TEXTS, IDS, MONEY, TIMES))
        buyer_choices = {
            "full_name": TEXTS,
            "email": texts,
            "sponsor_id": ids,
            "credit_limit": amounts,
            "created_date": timestamps,
        }
        buyer_choices |= {
            "notes": [*texts, "n" * 4001],
            "badge": [None, b"", b"\xfe", b"\xff"],
        }
        buyer_choices |= {"risk_band": texts, "portal_visits": [None]}
        purchase_choices = {
            "buyer_id": IDS,
            "placed_at": TIMES,
            "status": TEXTS,
            "amount": amounts,
            "updated_date": timestamps,
        }
        line_choices = {
            "article_id": IDS[:4],
            "quantity": MONEY[:6],
            "unit_price": MONEY,
            "recipient_id": ids,
            "remark": texts,
        }
        event_choices = {
            "side": "AB",
            "terminal": texts,
            "event_code": _with_nulls(TEXTS[:4]),
            "caption": _with_nulls(TEXTS[:3]),
        }
        event_choices |= {"logged_at": timestamps, "received_at": TIMES[2:4]}
        line_keys = [
            {"purchase_id": purchase_id, "line_no": n}
            for purchase_id, n in product(IDS[::2], IDS[:3])
        ]
        journal = [self.row(event_choices) for _ in range(90)]
        return {
            **self.twin("buyer", ({"buyer_id": n} for n in IDS), buyer_choices),
            **self.twin(
                "purchase", ({"purchase_id": n} for n in IDS), purchase_choices
            ),
            **self.twin("purchase_line", line_keys, line_choices),
            "event_journal": journal
            + [{**row, "side": "B"} for row in self.some(journal, 0.3)],
        }

    def metadata(self) -> dict[str, list]:
        config_choices = {
            "enabled": "YYYN",
            "sync_direction": list(Direction),
            "sync_mode": list(Mode),
            "priority": [1, 2, 7],
        }
        config_choices |= {"conflict_strategy": list(Strategy), "updated_by": TEXTS}
        excludable_columns = [*COLUMNS, "BUYER_ID", "EMAIL", "REMARK"]
        journal_key = self.some(["TERMINAL", "EVENT_CODE", "CAPTION"], 0.7)
        return {
            "dict_tables": [
                side
                for name in NAMES
                for side in self.some(self.table_sides(name), 0.85)
            ],
            "sync_config": [
                self.row(
                    config_choices,
                    table_name=name,
                    excluded_columns=self.some(excludable_columns, 0.3),
                    key_columns=(
                        journal_key
                        if name == "EVENT_JOURNAL"
                        else self.some(COLUMNS, 0.2)
                    ),
                )
                for name in self.some(
                    [*NAMES, "BUYER", "PURCHASE", "PURCHASE_LINE", "EVENT_JOURNAL"], 0.7
                )
            ],
        }

    def table_sides(self, name: str) -> list[dict]:
        column_choices = {
            "data_type": ["NUMBER"] * 4 + ["CLOB", "LONG"],
            "type_owner": [None] * 7 + [""],
        }
        column_choices |= {
            "data_length": [1, 22],
            "data_precision": [None, 9],
            "data_scale": [None, 0],
        }
        column_choices |= {"is_nullable": [True, False]}
        key_column_lists = [[], ["ID"], ["ID", "CODE"], ["CODE", "ID"], ["GONE"]]
        key_choices = {"is_enabled": [True, False], "column_names": key_column_lists}
        fk_choices = {
            "parent_table": NAMES,
            "is_enabled": [True, True, False],
            "is_deferrable": [True, True, False],
        }
        fk_choices |= {"column_names": key_column_lists}
        base_defs = {
            "column_defs": (
                column_choices,
                [
                    self.row(column_choices, column_name=column_name)
                    for column_name in COLUMNS
                ],
            ),
            "key_defs": (
                key_choices,
                [
                    self.row(key_choices, key_name=key_name, key_type=key_type)
                    for key_name, key_type in zip("zaB", "PUU")
                ],
            ),
            "fk_defs": (
                fk_choices,
                [
                    self.row(fk_choices, fk_name=fk_name)
                    for fk_name in self.some("FfG", 0.55)
                ],
            ),
        }
        table_choices = {
            "table_kind": ["HEAP"] * 5 + ["IOT", "TEMPORARY", "NESTED"],
            "last_analyzed": _with_nulls(TIMES),
        }
        table_choices |= {
            "num_rows": _with_nulls([0, 799, 800, 475_020, 500_000, 500_001, 2**63 - 1])
        }

        def generate_side(side: str) -> dict:
            defs = {
                field: [self.drifted(row, choices) for row in self.some(rows, 0.9)]
                for field, (choices, rows) in base_defs.items()
            }
            return self.row(table_choices, table_name=name, side=side, **defs)

        return [generate_side(side) for side in "AB"]

    def history(self) -> dict[str, list]:
        header_choices = {
            "run_type": list(RunType),
            "start_date": TIMES,
            "end_date": _with_nulls(TIMES),
            "dry_run": "YN",
        }
        header_choices |= {
            "requested_tables": [None, "", " t1,,T2 ,t1, nope", "T3,T4,T5,\U0001f600"],
            "executed_by": TEXTS,
        }
        header_choices |= {
            "error_mode": ["STOP"],
            "total_tables": [0, 1, 2, 3],
            "tables_excluded": [0, 1],
        }
        log_choices = {
            "run_id": IDS,
            "table_name": NAMES[:12],
            "start_date": TIMES,
            "end_date": _with_nulls(TIMES),
        }
        log_choices |= {
            "status": ["IN_PROGRESS", "SUCCESS", "SUCCESS_WITH_CONFLICTS", "FAILED"]
        }
        log_choices |= {
            "error_message": _with_nulls(TEXTS),
            "cluster_no": [None, 1, 2],
            "cluster_order": [None, 1, 2, 3],
        }
        log_choices |= dict.fromkeys(WRITE_COUNTERS, [0, 0, 2**40])
        conflict_choices = {
            "run_id": IDS,
            "table_name": NAMES[:3],
            "pk_hash_key": TEXTS[4:7],
            "resolved_date": TIMES,
        }
        conflict_choices |= {
            "pk_display": _with_nulls(TEXTS),
            "value_a": _with_nulls(ROW_IMAGES),
            "value_b": _with_nulls(ROW_IMAGES),
        }
        conflict_choices |= {
            "resolution_strategy": [*Strategy, DIRECTION_FORCED],
            "resolved_side": [None, "A", "B"],
        }
        return {
            "run_header": [
                self.row(header_choices, run_id=n) for n in self.some(IDS, 0.85)
            ],
            "run_log": [
                self.row(log_choices, log_id=n)
                for n in self.some(range(-100, 100), 0.9)
            ],
            "conflict_log": [
                self.row(conflict_choices, conflict_id=n)
                for n in self.some(range(-200, 200), 0.9)
            ],
        }
