import hashlib
import json
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from evenkeel import Limit, Rule
from evenkeel.functions.digests import canonical_text, exact_digest, key_hash
from evenkeel.functions.gaps import gap_columns
from evenkeel.functions.images import format_key, parse_image, row_image
from evenkeel.functions.names import matches_mask, split_names
from evenkeel.functions.times import truncate_to_hour, seconds_between
from evenkeel.operators.profile import count_limit_violations
from tests.support import create_df, session_settings

# A local time that falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 250)
VALUE = "value"


def evaluate_expression(spark, data_type, values, build_expr):
    df = create_df(spark, f"{VALUE} {data_type}", [(value,) for value in values])
    return [
        row[0]
        for row in df.select(build_expr(F.col(VALUE), df.schema[0].dataType)).collect()
    ]


def to_decimals(*values):
    return [Decimal(value) for value in values]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "data_type, values, expected",
    [
        (
            "decimal(12,2)",
            to_decimals("100", "-0.5", "0", "10.01", "0.07"),
            ["100", "-.5", "0", "10.01", ".07"],
        ),
        (
            "decimal(20,10)",
            to_decimals("1e-9", "-100.5", "0", "-0.25", "20"),
            [".000000001", "-100.5", "0", "-.25", "20"],
        ),
        ("decimal(9,9)", to_decimals("1e-9", "-0.5"), [".000000001", "-.5"]),
        ("decimal(5,0)", to_decimals("100", "0"), ["100", "0"]),
        ("bigint", [100, 0, -7, None], ["100", "0", "-7", None]),
        (
            "double",
            [100.0, -0.0, 0.5, 1e20, 1.5e-10],
            ["100", "0", ".5", "1.0E20", "1.5E-10"],
        ),
        (
            "timestamp_ntz",
            [DST_GAP_TIMESTAMP, datetime(1970, 1, 1)],
            ["2025-03-09 02:30:00.000250000", "1970-01-01 00:00:00.000000000"],
        ),
        (
            "timestamp",
            [DST_GAP_TIMESTAMP.replace(tzinfo=UTC)],
            ["2025-03-09 02:30:00.000250000 +00:00"],
        ),
        ("date", [date(2024, 2, 29)], ["2024-02-29"]),
        ("binary", [b"\x00\xff", b""], ["00FF", ""]),
        ("string", [" a ", "", None], [" a ", "", None]),
    ],
)
def test_canonical_text(spark, ansi, data_type, values, expected):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, data_type, values, canonical_text) == expected


def test_key_hash_and_format_key(spark):
    df = create_df(spark, "id int, code string", [(7, None)])
    key_fields = df.schema.fields
    expected = (hashlib.sha256(b"7~~<NULL>").hexdigest().upper(), "ID=7, CODE=<NULL>")
    assert (
        tuple(df.select(key_hash(key_fields), format_key(key_fields)).first())
        == expected
    )


def test_exact_digest_does_not_collide_on_null_markers_or_separators(spark):
    strings = [
        None,
        "",
        "-",
        "<NULL>",
        "a",
        "a~~",
        "~~a",
        "1:a",
        "0:",
        "\u00e9",
        "e\u0301",
    ]
    rows = [
        (x, y, z)
        for x in strings
        for y in strings
        for z in (None, b"", b"\xfe", b"\xff")
    ]
    df = create_df(spark, "x string, y string, z binary", rows)
    assert df.select(exact_digest(df.schema.fields)).distinct().count() == len(rows)


def test_row_image_preserves_nulls_and_precision(spark):
    amount = Decimal("12345678901234567890.10")
    df = create_df(
        spark,
        "amount decimal(30,2), at timestamp_ntz, note string",
        [(amount, DST_GAP_TIMESTAMP, None)],
    )
    image = json.loads(df.select(row_image(df.columns)).first()[0], parse_float=Decimal)
    assert image == {"AMOUNT": amount, "AT": "2025-03-09T02:30:00.000250", "NOTE": None}


def test_parse_image_preserves_values_as_exact_strings(spark):
    long_text = 'say \\"12\\": 3, ' * 20_000
    cases = {
        '{"A": 1.10, "B":12345678901234567890.12,"C":-2e3}': {
            "A": "1.10",
            "B": "12345678901234567890.12",
            "C": "-2e3",
        },
        ' {"\\u0041":"x\\\\","B":null,"C":"k: 1","D":true} ': {
            "A": "x\\",
            "B": None,
            "C": "k: 1",
            "D": "true",
        },
        f'{{"A":"{long_text}"}}': {"A": long_text.replace("\\", "")},
        "{}": {},
    }
    assert evaluate_expression(
        spark, "string", cases, lambda col, _: parse_image(col)
    ) == list(cases.values())


def test_parse_image_returns_null_unless_input_is_single_json_object(spark):
    # Synthetic row images that are intentionally malformed.
    malformed = [
        None,
        "",
        " ",
        "null",
        "5",
        '"x"',
        "[]",
        '[{"A":1}]',
        '{"A":1',
        '{"A":"x',
        '{"A":1}x',
        "{},{}",
        "{}{}",
    ]
    malformed += ["{'A':1}", '{"A":01}', '{"A":NaN}', '{"A":1,}', '{"A":1}]', '{"A":[1']
    assert evaluate_expression(
        spark, "string", malformed, lambda col, _: parse_image(col)
    ) == [None] * len(malformed)


def test_split_names_trims_and_keeps_duplicates(spark):
    parsed = evaluate_expression(
        spark, "string", [" a, B,,a , ", "", None], lambda col, _: split_names(col)
    )
    assert parsed == [["A", "B", "A"], [], None]


def test_masks_match_full_names_with_only_sql_like_wildcards(spark):
    cases = {
        "Audit_Log": True,
        "LOGS": False,
        "T1": True,
        "T12": False,
        "X[1]": True,
        "X1": False,
        "A\\B": True,
    }
    matched = evaluate_expression(
        spark, "string", cases, lambda col, _: matches_mask(col, "%log, t_,x[1],a\\b")
    )
    assert matched == list(cases.values())


def test_gap_percentage_is_exact_for_small_and_large_counts(spark):
    pairs = [
        (800, 799),
        (20_000, 19_999),
        (0, 5),
        (3, 3),
        (2**63 - 1, 1),
        (2 * 10**18 + 1, 2 * 10**18 + 1 - 10**14),
    ]
    df = create_df(
        spark, "a bigint, b bigint", [*pairs, (0, 0), (None, 1)]
    ).withColumns(gap_columns("a", "b"))
    with localcontext(prec=60):
        expected = [
            (Decimal(100 * abs(b - a)) / max(a, b)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            for a, b in pairs
        ]
    assert [row.diff_pct for row in df.collect()] == [*expected, None, None]


def test_time_arithmetic_ignores_daylight_saving(spark):
    df = create_df(
        spark,
        "start timestamp_ntz, end timestamp_ntz",
        [(DST_GAP_TIMESTAMP, datetime(2025, 3, 9, 3, 30, 1))],
    )
    result = df.select(
        truncate_to_hour(F.col("start")), seconds_between(F.col("start"), F.col("end"))
    ).first()
    assert tuple(result) == (datetime(2025, 3, 9, 2), 3600.99975)


@pytest.mark.parametrize(
    "rule, bound, data_type, fitting, lost",
    [
        (Rule.MAX_BYTES, 2, "string", ["ab", "\u00e9", None], ["ab ", "\u00e9a"]),
        (Rule.MAX_CHARS, 2, "string", ["\u00e9\u00e9", None], ["abc"]),
        (Rule.NOT_NULL, None, "string", [""], [None]),
        (Rule.FITS_TYPE, "int", "bigint", [-(2**31), None], [2**31]),
        (
            Rule.FITS_TYPE,
            "decimal(4,1)",
            "decimal(10,3)",
            to_decimals("-999.9"),
            to_decimals("1000", "0.25", "999.95"),
        ),
        (
            Rule.WHOLE_SECONDS,
            None,
            "timestamp_ntz",
            [datetime(1969, 1, 1, 1, 1, 1), None],
            [DST_GAP_TIMESTAMP],
        ),
    ],
)
def test_counts_limit_violations(spark, rule, bound, data_type, fitting, lost):
    df = create_df(
        spark, f"{VALUE} {data_type}", [(value,) for value in fitting + lost]
    )
    assert count_limit_violations(
        df, [Limit(VALUE, rule, bound)]
    ).first().lost_rows == len(lost)
