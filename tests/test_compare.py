import math
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr

from evenkeel import Direction, Mode, Policy, Strategy, Twin
from evenkeel.operators import compare, resolve
from evenkeel.operators.compatibility import check_twin, with_affected_rows
from evenkeel.operators.keys import key_profile
from evenkeel.operators.merge import filter_new_rows, apply_policy
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    data_dir,
    get_executed_plan,
    create_df,
    session_settings,
    collect_shuffle_stats,
    write_parquet,
)

CONFUSABLE_STRINGS = [
    None,
    "",
    " ",
    "<NULL>",
    "a",
    "A",
    "a ",
    "a~~",
    "~~a",
    "\u00e9",
    "e\u0301",
]
SCHEMA = "k1 string, k2 string, x string, y string, stamp string"
POLICIES = [
    Policy(direction, mode)
    for direction in (Direction.A_TO_B, Direction.B_TO_A)
    for mode in Mode
]
POLICIES += [
    Policy(mode=mode, strategy=strategy) for strategy in Strategy for mode in Mode
]


@pytest.fixture(scope="module")
def sides():
    """Return a key-to-values dict for each side, with nulls and confusable strings in both keys and values."""
    rng, a, b = random.Random(7), {}, {}
    for key in ((k1, k2) for k1 in CONFUSABLE_STRINGS for k2 in CONFUSABLE_STRINGS):
        x, y = rng.choices(CONFUSABLE_STRINGS, k=2)
        if rng.random() < 0.8:
            a[key] = (x, y)
        if rng.random() < 0.8:
            b[key] = rng.choice(
                [(x, y), (x, y), (y, x), (x, rng.choice(CONFUSABLE_STRINGS))]
            )
    return a, b


@pytest.fixture(scope="module")
def twin(spark, sides):
    df_a, df_b = (
        create_df(spark, SCHEMA, [(*k, *v, stamp) for k, v in rows.items()])
        for rows, stamp in zip(sides, "ab")
    )
    return Twin("ODD", df_a, df_b, ("k1", "k2"), excluded=("STAMP",))


@pytest.fixture(params=["one shuffle", "value digests first", "row digests first"])
def each_method(request, monkeypatch, as_if_large):
    """Force each comparison method in turn, regardless of row size."""
    monkeypatch.setattr(
        compare, "_is_bulky", lambda twin: request.param != "one shuffle"
    )
    if request.param == "row digests first":
        monkeypatch.setattr(compare, "MANY_COLUMNS", 0)


@pytest.mark.parametrize("large", [(), ("y",)], ids=["small values", "a large value"])
def test_classification_matches_brute_force(twin, sides, large, each_method):
    a, b = sides
    expected = [(*key, "INSERT_TO_B") for key in a.keys() - b.keys()]
    expected += [(*key, "INSERT_TO_A") for key in b.keys() - a.keys()]
    expected += [
        (*key, "CONFLICT_CANDIDATE") for key in a.keys() & b.keys() if a[key] != b[key]
    ]
    twin = replace(twin, large=large)
    assert_same_rows(compare.classify_differences(twin), expected)
    assert_same_rows(
        compare.differences(twin).select(
            *compare.coalesce_key_columns(twin.key), "diff_type"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "policy",
    POLICIES,
    ids=lambda policy: f"{policy.direction}-{policy.resolution}-{policy.mode}",
)
def test_reconciled_sides_match_brute_force(twin, sides, policy):
    def compute_expected_rows(target, source, stamp, direction, strategy):
        is_bidirectional = policy.direction == "BIDIRECTIONAL"
        should_insert = policy.mode != "UPDATE" and (
            is_bidirectional or policy.direction == direction
        )
        should_update = policy.mode != "INSERT" and (
            policy.strategy == strategy
            if is_bidirectional
            else policy.direction == direction
        )
        existing = [
            (*key, *(source.get(key, values) if should_update else values), stamp)
            for key, values in target.items()
        ]
        return existing + [
            (*key, *values, None)
            for key, values in source.items()
            if should_insert and key not in target
        ]

    a, b = sides
    result = apply_policy(twin, policy)
    assert_same_rows(
        result.a, compute_expected_rows(a, b, "a", "B_TO_A", "SOURCE_B_WINS")
    )
    assert_same_rows(
        result.b, compute_expected_rows(b, a, "b", "A_TO_B", "SOURCE_A_WINS")
    )


@pytest.mark.parametrize(
    "policy, expected",
    [
        (Policy("A_TO_B"), [("INSERT_TO_B", "A_TO_B"), ("UPDATE_TO_B", "A_TO_B")]),
        (Policy("B_TO_A", "UPDATE"), [("UPDATE_TO_A", "B_TO_A")]),
        (
            Policy(),
            [("INSERT_TO_B", "A_TO_B"), ("INSERT_TO_A", "B_TO_A"), ("CONFLICT", None)],
        ),
    ],
)
def test_resolution_assigns_diff_type_and_direction(twin, policy, expected):
    resolved_df = resolve.resolve_differences(compare.differences(twin), policy)
    assert_same_rows(resolved_df.select("diff_type", "direction").distinct(), expected)


@pytest.mark.parametrize("large", [(), ("b",)], ids=["small values", "a large value"])
def test_handles_column_name_order_and_type_edge_cases(spark, large, each_method):
    schema = "`row.id` int, a array<int>, b string, `diff_type` double, `tag map` map<string,int>"
    df_a = create_df(
        spark,
        schema,
        [
            (1, [1, None], "x", -0.0, {"k": 1}),
            (2, [1], "x", math.nan, {}),
            (3, [], "x", 1.0, {}),
        ],
    )
    df_b = create_df(
        spark,
        schema,
        [
            (1, [1, None], "x", 0.0, {}),
            (2, [1], "x", math.nan, {}),
            (3, None, "x", 1.0, {}),
        ],
    )
    df_b = df_b.selectExpr(
        "`tag map`", "diff_type", "b AS B", "a", "`row.id` AS `ROW.ID`"
    )
    twin = Twin("AWKWARD", df_a, df_b, ("row.id",), large=large)
    assert_same_rows(compare.classify_differences(twin), [(3, "CONFLICT_CANDIDATE")])
    result = apply_policy(twin, Policy("A_TO_B"))
    assert result.b.columns == df_b.columns
    assert compare.classify_differences(result).isEmpty()


def test_table_with_only_key_columns(spark):
    twin = Twin(
        "TAGS",
        create_df(spark, "k int", [(1,), (2,)]),
        create_df(spark, "k int", [(2,), (3,)]),
        ("k",),
    )
    assert_same_rows(apply_policy(twin, Policy("A_TO_B")).b, [(1,), (2,), (3,)])


def test_table_with_hundreds_of_columns(spark, as_if_large):
    schema = ", ".join(f"c{n} int" for n in range(300))
    df_a, df_b = (
        create_df(spark, schema, [(1, *[0] * 299), (2, *[0] * 298, last_value)])
        for last_value in (0, None)
    )
    diff_df = compare.differences(Twin("WIDE", df_a, df_b, ("c0",)))
    assert_same_rows(diff_df.select("A.c0", "A.c299", "B.c299"), [(2, 0, None)])


@pytest.mark.parametrize("treatment", ["excluded", "one-sided", "large"])
def test_large_columns_are_shuffled_only_for_rows_that_differ(
    spark, tmp_path, monkeypatch, as_if_large, treatment
):
    matching_rows = [(k, 0, "x") for k in range(1, 500)]
    df_a, df_b = (
        spark.read.parquet(
            write_parquet(
                tmp_path / name,
                "k int, v int, bulk string",
                [*matching_rows, (0, v, "x")],
            )
        )
        for name, v in {"a": 1, "b": 2}.items()
    )
    twins = {
        "excluded": Twin("T", df_a, df_b, ("k",), excluded=("bulk",)),
        "one-sided": Twin("T", df_a.drop("bulk"), df_b, ("k",)),
        "large": Twin("T", df_a, df_b, ("k",), large=("bulk",)),
    }
    captured_dfs = []
    original_materialize = compare.materialize
    monkeypatch.setattr(
        compare,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    captured_dfs.append(compare.differences(twins[treatment]))
    assert {
        count
        for df in captured_dfs
        for schema, count in collect_shuffle_stats(df)
        if "string" in schema
    } == {1}


def test_bucketed_sides_are_compared_without_a_shuffle(spark):
    for name, ids in {"bucketed_a": range(0, 60), "bucketed_b": range(1, 60)}.items():
        create_df(spark, "id int, v int", [(n, n) for n in ids]).coalesce(
            1
        ).write.bucketBy(4, "id").saveAsTable(name)
    twin = Twin(
        "BUCKETED",
        spark.table("bucketed_a"),
        spark.table("bucketed_b"),
        ("id",),
        primary_key=True,
    )
    with session_settings(spark, LARGE_DATA_CONF):
        assert "Exchange" not in get_executed_plan(compare.classify_differences(twin))


@pytest.mark.parametrize(
    "table, key, price, expected",
    [
        ("orders", "o_orderkey", "o_totalprice", (215, 116, 117)),
        ("customer", "c_custkey", "c_acctbal", (22, 12, 12)),
        ("part", "p_partkey", "p_retailprice", (29, 16, 15)),
    ],
)
def test_known_drift_is_counted_and_reconciled(spark, table, key, price, expected):
    df_a = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
    drifted_df = df_a.filter(f"{key} % 7 != 0").withColumn(
        price, expr(f"if({key} % 11 = 3, {price} + 1, {price})")
    )
    added_df = df_a.filter(f"{key} % 13 = 0").withColumn(key, col(key) + 10_000_000)
    twin = Twin(table, df_a, drifted_df.union(added_df), (key,))
    assert_same_rows(compare.count_differences(twin), [expected])
    assert compare.classify_differences(
        apply_policy(twin, Policy(strategy="SOURCE_A_WINS"))
    ).isEmpty()


def test_filter_new_rows_is_null_safe(spark):
    candidates_df = create_df(spark, "k string, v int", [(None, 1), ("", 2), ("a", 3)])
    assert_same_rows(
        filter_new_rows(
            candidates_df,
            create_df(spark, "k string", [(None,), (None,), ("a",)]),
            ["k"],
        ),
        [("", 2)],
    )


def test_key_profile_includes_empty_side(spark):
    twin = Twin(
        "T",
        create_df(spark, "k string", [(None,), (None,), ("",)]),
        create_df(spark, "k string"),
        ("k",),
    )
    assert_same_rows(key_profile(twin), [("A", 3, 2, 2, False), ("B", 0, 0, 0, True)])


@pytest.mark.parametrize(
    "schema_a, schema_b, expected",
    [
        ("k int, v string", "V string, K int", []),
        ("k int, v string", "k int, v int", [("V", "TYPE_MISMATCH", "BLOCKING")]),
        (
            "k int, v decimal(10,2)",
            "k int, v decimal(10,3)",
            [("V", "LENGTH_MISMATCH", "BLOCKING")],
        ),
        (
            "k int, v int not null",
            "k int, v int",
            [("V", "NULLABLE_MISMATCH", "WARNING")],
        ),
        (
            "k int, v int",
            "k int, w int",
            [("V", "MISSING_IN_B", "WARNING"), ("W", "MISSING_IN_A", "WARNING")],
        ),
        ("k int, v int", "v int", [("K", "MISSING_IN_B", "BLOCKING")]),
        ("v int", "v int", [("K", "MISSING_IN_A", "BLOCKING")]),
        (
            "k int, v map<int,int>",
            "k int, v map<int,int>",
            [("V", "UNSUPPORTED_TYPE", "WARNING")],
        ),
        ("k map<int,int>", "k map<int,int>", [("K", "UNSUPPORTED_TYPE", "BLOCKING")]),
    ],
)
def test_schema_issues(spark, schema_a, schema_b, expected):
    issues = check_twin(
        Twin("T", create_df(spark, schema_a), create_df(spark, schema_b), ("k",))
    ).issues
    assert [
        (issue.column_name, issue.issue_type, issue.severity) for issue in issues
    ] == expected


def test_excluded_key_column_remains_in_join_key(twin):
    twin = replace(twin, excluded=("k1", "stamp"))
    assert twin.synced == ["k1", "k2", "x", "y"]
    (issue,) = check_twin(twin).issues
    assert (issue.issue_type, issue.severity) == ("KEY_COLUMN_EXCLUDED", "WARNING")


def test_issues_report_affected_row_counts(spark):
    df_a = create_df(spark, "k int, v int", [(1, 5), (2, None)])
    df_b = create_df(spark, "k int", [(1,), (1,), (1,)])
    twin = Twin("T", df_a, df_b, ("k",))
    issues = with_affected_rows(twin, check_twin(twin).issues)
    actual = [(issue.issue_type, issue.side, issue.affected_rows) for issue in issues]
    assert actual == [("KEY_NOT_UNIQUE", "B", 2), ("MISSING_IN_B", "A", 1)]
