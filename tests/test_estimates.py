"""Validate jobs that have no fixed expected output against exact counts, error bounds or held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from dataclasses import replace
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from evenkeel import Twin
from evenkeel.history import forecast
from evenkeel.operators.compare import estimate_differences
from evenkeel.operators.linkage import match_rekeyed_rows
from evenkeel.operators.profile import compute_column_statistics
from evenkeel.operators.volumes import compute_table_fingerprint
from evenkeel.queries import differences, load_expected_sql, gaps, history, shop
from tests.support import assert_same_rows, data_dir, connect_duckdb, create_df

DURATIONS_SUBQUERY = """(SELECT *, epoch_us(end_date - start_date) / 1e6 AS seconds FROM run_log
           WHERE status LIKE 'SUCCESS%' AND end_date > start_date)"""
PROPOSED = "outcome = 'PROPOSED'"
WORKLOAD_SCHEMA = "table_rows double, writes bigint, dry_run string, seconds double"


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_only_exact_copy_matches_side_a_fingerprint(spark, folder):
    counts = connect_duckdb(folder).execute(
        f"SELECT table_name, input_a, input_b FROM ({load_expected_sql('parts/twin_counts')})"
    )
    expected = [
        row
        for name, count_a, count_b in counts.fetchall()
        for row in [
            (name, "A", count_a, True),
            (name, "A_COPY", count_a, True),
            (name, "B", count_b, False),
        ]
    ]
    assert_same_rows(
        differences.table_fingerprints(spark, folder).drop("fingerprint"), expected
    )


def test_fingerprint_detects_changes_and_ignores_order(spark):
    def compute_fingerprint(rows, columns=("x", "y")):
        return (
            compute_table_fingerprint(
                create_df(spark, "x string, y string", rows), columns
            )
            .first()
            .fingerprint
        )

    pair = [("a", "b"), ("c", "d")]
    tables = [
        [],
        [(None, None)],
        [("", None)],
        [(None, "")],
        [("ab", "")],
        pair[:1],
        pair[:1] * 2,
        pair[1:] * 2,
        pair,
    ]
    assert (
        len({compute_fingerprint(rows) for rows in [*tables, [("a", "d"), ("c", "b")]]})
        == len(tables) + 1
    )
    assert compute_fingerprint(pair) == compute_fingerprint(pair[::-1], ("y", "x"))


def test_daily_partition_fingerprints_match_exact_comparison(spark, folder):
    expected = connect_duckdb(folder).execute("""
        SELECT placed_at::DATE, sum(a), sum(b), bool_and(a = b) FROM (
            SELECT placed_at, count(*) FILTER (side = 'A') AS a, count(*) FILTER (side = 'B') AS b
            FROM (SELECT 'A' AS side, * FROM purchase_a UNION ALL SELECT 'B', * FROM purchase_b)
            GROUP BY purchase_id, buyer_id, placed_at, status, amount
        ) GROUP BY ALL""")
    days = gaps.partition_fingerprints(spark, folder).collect()
    assert_same_rows(
        [(day.placed_day, day.rows_a, day.rows_b, day.in_sync) for day in days],
        expected.fetchall(),
    )
    for day in days:
        assert (day.fingerprint_a is None, day.fingerprint_b is None) == (
            day.rows_a == 0,
            day.rows_b == 0,
        )


def test_estimated_differences_are_within_error_bound(spark, folder):
    exact_counts = connect_duckdb(folder).execute(
        f"SELECT diff_type, count(*) FROM ({load_expected_sql('diff_rows')}) GROUP BY ALL"
    )
    estimates = dict(gaps.estimate_diff_size(spark, folder).collect())
    assert len(estimates) == 3
    for diff_type, count in exact_counts.fetchall():
        assert abs(estimates[diff_type] - count) <= 100 + 15 * math.sqrt(count)


def test_estimate_ignores_row_order_and_is_zero_for_equal_sides(spark, folder):
    twin = shop.twin(spark, folder, shop.PURCHASE_LINE)
    assert_same_rows(
        estimate_differences(replace(twin, a=twin.a.repartition(5))),
        estimate_differences(twin),
    )
    assert [
        row.estimated_rows
        for row in estimate_differences(replace(twin, b=twin.a)).collect()
    ] == [0, 0, 0]


def test_column_statistics_are_within_five_percent(spark, folder):
    connection = connect_duckdb(folder)
    statistics = gaps.estimate_column_stats(spark, folder).collect()
    assert len(statistics) == 14
    for side, column, row_count, null_count, distinct_count in statistics:
        query = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM purchase_line_{side}"
        ((expected_rows, expected_nulls, expected_distinct),) = connection.execute(
            query
        ).fetchall()
        assert (row_count, null_count) == (expected_rows, expected_nulls)
        assert abs(distinct_count - expected_distinct) <= max(
            3, 0.05 * expected_distinct
        )


def test_distinct_count_includes_empty_string_but_not_null(spark):
    df = create_df(
        spark, "blank string, absent int", [("", None), ("", None), (None, None)]
    )
    assert_same_rows(
        compute_column_statistics(df), [("BLANK", 3, 1, 1), ("ABSENT", 3, 3, 0)]
    )


def test_duration_quantiles_are_observed_values_within_rank_error(spark, folder):
    query = f"SELECT table_name, list(seconds ORDER BY seconds) FROM {DURATIONS_SUBQUERY} GROUP BY ALL"
    durations = dict(connect_duckdb(folder).execute(query).fetchall())
    quantiles = history.table_duration_quantiles(spark, folder).collect()
    assert {row.table_name: row.run_count for row in quantiles} == {
        name: len(d) for name, d in durations.items()
    }
    for name, count, *estimates in quantiles:
        for quantile, estimate in zip((0.5, 0.95), estimates):
            ranks = range(
                bisect_left(durations[name], estimate) + 1,
                bisect_right(durations[name], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 1 + 0.01 * count for rank in ranks
            )


def test_forecast_error_is_less_than_half_of_median_baseline(spark, folder):
    connection = connect_duckdb(folder)
    ((median,),) = connection.execute(
        f"SELECT median(seconds) FROM {DURATIONS_SUBQUERY} WHERE start_date < '2025-10-01'"
    ).fetchall()
    held_out = connection.execute(
        f"SELECT log_id, table_name, seconds FROM {DURATIONS_SUBQUERY} WHERE start_date >= '2025-10-01'"
    )
    predictions = history.predict_table_duration(spark, folder).collect()
    assert_same_rows([row[:3] for row in predictions], held_out.fetchall())
    error = mean(
        abs(math.log(row.predicted_seconds / row.actual_seconds)) for row in predictions
    )
    assert error < 0.5 * mean(
        abs(math.log(median / row.actual_seconds)) for row in predictions
    )


@pytest.mark.parametrize("training, expected", [([], 1.0), ([(5.0, 0, "N", 3.0)], 3.0)])
def test_forecast_handles_minimal_training_data_and_nulls(
    spark, warehouse, training, expected
):
    forecast.train_duration_model(
        warehouse, create_df(spark, WORKLOAD_SCHEMA, training)
    )
    workload_df = create_df(
        spark,
        WORKLOAD_SCHEMA,
        [(None, 0, None, None), (1e18, 2**62, "N", None), (0.0, -4, "Y", None)],
    )
    predicted = [
        row.predicted_seconds
        for row in forecast.predict_durations(warehouse, workload_df).collect()
    ]
    assert predicted == pytest.approx([expected] * 3)


def test_rekeyed_buyers_are_matched_with_high_recall_and_precision(spark, folder):
    buyers = shop.twin(spark, folder, shop.BUYER)
    id_offset = 10**12
    shared_ids = sorted(
        row.buyer_id
        for row in buyers.a.join(buyers.b, "buyer_id", "left_semi").collect()
    )
    rekeyed_ids = random.Random(1).sample(shared_ids, 300)
    new_id = when(
        col("buyer_id").isin(rekeyed_ids), col("buyer_id") + id_offset
    ).otherwise(col("buyer_id"))
    twin = replace(buyers, b=buyers.b.withColumn("buyer_id", new_id))

    pairs = [
        row[:2]
        for row in match_rekeyed_rows(twin, ["full_name", "email"])
        .filter(PROPOSED)
        .collect()
    ]

    is_correct = [
        id_b == id_a + id_offset
        for id_a, id_b in pairs
        if id_a in rekeyed_ids or id_b >= id_offset
    ]
    assert sum(is_correct) >= 0.95 * len(rekeyed_ids)
    assert mean(is_correct) >= 0.99


def test_proposed_matches_pair_unmatched_buyers_one_to_one(spark, folder):
    states = {
        key: state
        for key, state, _ in connect_duckdb(folder)
        .execute(load_expected_sql("parts/buyer_states"))
        .fetchall()
    }
    pairs = differences.match_rekeyed_rows(spark, folder).filter(PROPOSED).collect()
    assert {(states[pair.buyer_id_a], states[pair.buyer_id_b]) for pair in pairs} == {
        ("ONLY_A", "ONLY_B")
    }
    assert (
        len({pair.buyer_id_a for pair in pairs})
        == len({pair.buyer_id_b for pair in pairs})
        == len(pairs)
    )


def match_people(spark, only_a, only_b):
    """Run record linkage on the unmatched rows plus 200 rows that match by key. Names and emails are synthetic."""
    shared_rows = [
        (
            n,
            f"person {n * 7919}",
            f"p{n}@shop.example" if n > 2 else "none@shop.example",
        )
        for n in range(200)
    ]
    df_a, df_b = (
        create_df(spark, "id int, name string, email string", shared_rows + rows)
        for rows in (only_a, only_b)
    )
    return match_rekeyed_rows(Twin("PEOPLE", df_a, df_b, ("id",)), ["name", "email"])


def test_typos_are_matched_but_placeholders_and_blanks_are_not(spark):
    only_a = [
        (900, "Ada Quill", "quill@shop.example"),
        (901, "Bo Reed", "none@shop.example"),
        (902, None, ""),
    ]
    only_b = [
        (950, "Ada Quil", " Quill@shop.example"),
        (951, "Cy Stone", "none@shop.example"),
        (952, "", None),
    ]
    matches_df = match_people(spark, only_a, only_b).drop("match_probability")
    assert_same_rows(matches_df, [(900, 950, "SIMILAR", "EQUAL", "PROPOSED", None)])


def test_matches_rows_with_shared_emails_and_reports_ambiguous_blocks(spark):
    shared_email = "family@shop.example"
    duplicate = ("Di Marsh", "marsh@shop.example")
    only_a = [
        (900, "Ada Quill", "p7@shop.example"),
        (901, "Bo Reed", shared_email),
        (902, "Cy Stone", shared_email),
        (903, *duplicate),
    ]
    only_b = [
        (950, "Ada Quil", "p7@shop.example"),
        (951, "Bo Reid", shared_email),
        (952, "Si Stone", shared_email),
    ]
    matches_df = match_people(
        spark, only_a, [*only_b, (953, *duplicate), (954, *duplicate)]
    )
    proposed = [(id_a, id_a + 50, "PROPOSED", None) for id_a in (900, 901, 902)]
    ambiguous = [
        (*ids, "AMBIGUOUS", 3) for ids in [(903, None), (None, 953), (None, 954)]
    ]
    assert_same_rows(
        matches_df.select("id_a", "id_b", "outcome", "block_rows"), proposed + ambiguous
    )
