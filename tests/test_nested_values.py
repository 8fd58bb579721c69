"""All row comparison strategies agree with value equality on nested types and edge-case values."""

import math
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from evenkeel import Twin
from evenkeel.operators import compare
from evenkeel.operators.volumes import filter_changed_groups, compute_table_fingerprint
from tests.support import LARGE_DATA_CONF, assert_same_rows, create_df, session_settings

# `texts` is created as binary and cast to string so that it can contain invalid UTF-8.
NESTED_SCHEMA = "k int, numbers array<double>, lists array<array<int>>, texts array<binary>, pair struct<x:string,y:string>"
DEFAULT_VALUES = {"numbers": [], "lists": [], "texts": [], "pair": ("", "")}

# Values in the same inner list are equal; all others differ.
EQUIVALENCE_CLASSES = {
    "numbers": [
        [[0.0], [-0.0]],
        [[math.nan], [-math.nan]],
        [[1.0, None]],
        [[None, 1.0]],
        [[None]],
        [[]],
        [None],
    ],
    "lists": [[[[1], [2]]], [[[1, 2]]], [[[1, 2], []]], [[[]]], [[None]], [[[None]]]],
    "texts": [
        [[b"\xfe"]],
        [[b"\xff"]],
        [[b"a", b"b"]],
        [[b"ab"]],
        [[b"a1:b"]],
        [[b"-"]],
        [[b""]],
        [[None]],
    ],
    "pair": [[("q", None)], [(None, "q")], [(None, None)], [None]],
}
CASES = [
    (name, x, y, class_a is not class_b)
    for name, classes in EQUIVALENCE_CLASSES.items()
    for class_a, class_b in product(classes, repeat=2)
    for x, y in product(class_a, class_b)
]


def side(spark, values):
    rows = [
        (k, *(DEFAULT_VALUES | {name: value}).values())
        for k, (name, value) in enumerate(values)
    ]
    return create_df(spark, NESTED_SCHEMA, rows).withColumn(
        "texts", col("texts").cast("array<string>")
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["small", "large"])
@pytest.mark.parametrize("width", [compare.MANY_COLUMNS, compare.MANY_COLUMNS + 1])
def test_diff_is_independent_of_column_count_data_size_and_fingerprint_pruning(
    spark, width, settings
):
    padding = {f"pad{i}": lit(i) for i in range(width - len(DEFAULT_VALUES))}
    df_a, df_b = (
        side(spark, [(case[0], case[i]) for case in CASES]).withColumns(padding)
        for i in (1, 2)
    )
    table_pair = Twin("NESTED", df_a, df_b, ("k",))
    expected = [(k,) for k, case in enumerate(CASES) if case[-1]]
    with session_settings(spark, settings):
        assert_same_rows(compare.classify_differences(table_pair).select("k"), expected)
        assert_same_rows(compare.differences(table_pair).select("A.k"), expected)
        pruned_pair = filter_changed_groups(table_pair, col("k"))
        assert_same_rows(pruned_pair.a.select("k"), expected)
        assert_same_rows(compare.differences(pruned_pair).select("A.k"), expected)


def test_table_fingerprint_is_sensitive_to_null_position(spark):
    cases = [
        ("numbers", [1.0, None]),
        ("numbers", [None, 1.0]),
        ("pair", ("q", None)),
        ("pair", (None, "q")),
    ]
    assert (
        len(
            {
                compute_table_fingerprint(side(spark, [case]), list(DEFAULT_VALUES))
                .first()
                .fingerprint
                for case in cases
            }
        )
        == 4
    )


def test_array_diff_reports_first_mismatch(spark):
    cases = [
        ([(1, "a")], [(1, "a")], None),
        ([(1, "a"), (2, None)], [(1, "a"), (2, "")], (2, 2, 2, "y")),
        ([(1, "a"), (2, "b")], [(2, "b"), (1, "a")], (2, 2, 1, "x")),
        ([(1, "a")], [(1, "a"), None], (1, 2, 2, None)),
        ([None], [(None, None)], (1, 1, 1, None)),
        (None, [], (None, 0, None, None)),
    ]
    schema = "k int, items array<struct<X:int,y:string>>"
    table_pair = Twin(
        "T",
        *(
            create_df(spark, schema, [(k, case[i]) for k, case in enumerate(cases)])
            for i in (0, 1)
        ),
        ("k",),
    )
    expected = [
        (k, "ITEMS", *mismatch) for k, (_, _, mismatch) in enumerate(cases) if mismatch
    ]
    assert_same_rows(compare.diff_array_columns(table_pair), expected)
    swapped_df = compare.diff_array_columns(
        replace(table_pair, a=table_pair.b, b=table_pair.a)
    )
    assert_same_rows(
        swapped_df,
        [
            (k, name, size_b, size_a, *rest)
            for k, name, size_a, size_b, *rest in expected
        ],
    )
