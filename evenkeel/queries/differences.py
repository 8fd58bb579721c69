"""Find, report and export differences between the sides without modifying either."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from evenkeel.codes import Direction, Side, Strategy
from evenkeel.frames import union_all
from evenkeel.functions.columns import literal_columns
from evenkeel.functions.digests import key_hash, to_canonical_string, sha256_hex
from evenkeel.history.trail import CONFLICT_LOG, RUN_HEADER, log_conflicts
from evenkeel.model import Policy
from evenkeel.operators import compare, linkage, resolve
from evenkeel.operators.profile import compute_column_drift
from evenkeel.operators.volumes import filter_changed_groups, compute_table_fingerprint
from evenkeel.plans.dictionary import filter_side
from evenkeel.queries import shop
from evenkeel.session import run_in_parallel
from evenkeel.sources.extracts import write_extract
from evenkeel.sources.scratch import materialize, create_scratch_folder
from evenkeel.sources.warehouse import Warehouse
from evenkeel.twin import Twin


def diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every purchase line that is missing on one side or differs."""
    return compare.classify_differences(shop.twin(spark, data_dir, shop.PURCHASE_LINE))


def diff_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all differing purchases, shuffling only the days with mismatched fingerprints."""
    purchases = shop.twin(spark, data_dir, shop.PURCHASE)
    return compare.classify_differences(
        filter_changed_groups(purchases, col("placed_at").cast("date"))
    )


def diff_file_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchase lines exported from A as CSV and from B as JSON Lines; the formats introduce no differences."""
    lines = shop.twin(spark, data_dir, shop.PURCHASE_LINE)
    output_dir = create_scratch_folder(spark, "extracts").uri
    export_tasks = [
        partial(write_extract, lines.a, f"{output_dir}/a", "csv", lines.key),
        partial(write_extract, lines.b, f"{output_dir}/b", "json", lines.key),
    ]
    df_a, df_b = (
        extract.read(spark) for extract in run_in_parallel(spark, export_tasks)
    )
    remark_columns = [
        col(f"{side}.remark").alias(f"remark_{side.lower()}") for side in Side
    ]
    return compare.differences(replace(lines, a=df_a, b=df_b)).select(
        *compare.coalesce_key_columns(lines.key), "diff_type", *remark_columns
    )


def diff_large_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers with differences in their LOB columns (notes and badge), which row images do not capture."""
    return compare.diff_large_columns(shop.twin(spark, data_dir, shop.BUYER))


def diff_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the data dictionaries' column, key and foreign key arrays, reporting the first mismatch in each pair."""
    dictionary = shop.read(spark, data_dir, "dict_tables")
    df_a, df_b = (
        filter_side(dictionary, side).select(
            "table_name", "column_defs", "key_defs", "fk_defs"
        )
        for side in Side
    )
    return compare.diff_array_columns(
        Twin("DICT_TABLES", df_a, df_b, ("table_name",), primary_key=True)
    )


def state_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every buyer's comparison state, with the name and email from both sides."""
    return compare.build_state_view(
        shop.twin(spark, data_dir, shop.BUYER), ["full_name", "email"]
    )


def policy_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the writes to purchases for each combination of direction, strategy and mode."""
    return resolve.preview_policies(shop.twin(spark, data_dir, shop.PURCHASE))


def change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the purchase line changes under SOURCE_B_WINS as full rows, partitioned by direction."""
    lines = shop.twin(spark, data_dir, shop.PURCHASE_LINE)
    output_dir = create_scratch_folder(spark, "changes").uri
    changes_df = resolve.build_change_set(
        lines, compare.differences(lines), Policy(strategy=Strategy.SOURCE_B_WINS)
    )
    changes_df.write.partitionBy("direction").parquet(output_dir)
    return spark.read.schema(changes_df.schema).parquet(output_dir)


def conflict_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log both row images for every differing key in the three keyed tables, using a separate policy per table."""
    policies = {
        "BUYER": Policy(strategy=Strategy.SOURCE_A_WINS),
        "PURCHASE": Policy(),
        "PURCHASE_LINE": Policy(Direction.B_TO_A),
    }
    conflicts_df = union_all(
        resolve.build_conflict_records(twin, compare.differences(twin), policies[name])
        for name, twin in shop.twins(spark, data_dir).items()
    )
    warehouse = Warehouse.temporary(spark)
    with warehouse.draft() as draft:
        log_conflicts(draft, RUN_HEADER.next_id(draft), conflicts_df)
    return CONFLICT_LOG.read(warehouse).select(*conflicts_df.drop("key_digest").columns)


def row_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's canonical string, with key and row hashes that any database can recompute."""
    purchases = shop.twin(spark, data_dir, shop.PURCHASE)
    canonical_string = to_canonical_string(
        purchases.key_fields + purchases.value_fields
    )
    canonical_df = _union_synced_rows(purchases).select(
        "side",
        *purchases.key,
        canonical_string.alias("row_text"),
        key_hash(purchases.key_fields).alias("pk_hash_key"),
    )
    return canonical_df.withColumn("row_hash", sha256_hex(col("row_text")))


def large_value_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portable buyer hashes that cover the full contents of the notes and badge columns."""
    buyers = shop.twin(spark, data_dir, shop.BUYER)
    canonical_string = to_canonical_string(
        buyers.key_fields + buyers.value_fields, large=buyers.large_values
    )
    return _union_synced_rows(buyers).select(
        "side",
        *buyers.key,
        sha256_hex(col("badge")).alias("badge_hash"),
        sha256_hex(canonical_string).alias("row_hash"),
    )


def diff_against_stored_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full buyer rows that A must send to B, using only B's stored keys and row hashes."""
    buyers = shop.twin(spark, data_dir, shop.BUYER)
    warehouse = Warehouse.temporary(spark)
    with warehouse.draft() as draft:
        draft.replace(
            "buyer_digests",
            compare.row_digests(buyers.b, buyers.key, buyers.value_fields),
        )
    digests_df = warehouse.read("buyer_digests")
    return compare.diff_against_digests(
        buyers.a.select(*buyers.synced), digests_df, buyers.key, buyers.value_fields
    )


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute table fingerprints for side A, a reordered copy of side A, and side B."""

    def fingerprint_versions(twin: Twin) -> DataFrame:
        reordered_df = materialize(twin.a.sortWithinPartitions(xxhash64(*twin.key)))
        return union_all(
            compute_table_fingerprint(df, twin.synced).select(
                *literal_columns(table_name=twin.name, version=version), "*"
            )
            for version, df in {
                "A": twin.a,
                "A_COPY": reordered_df,
                "B": twin.b,
            }.items()
        )

    fingerprints_df = union_all(
        run_in_parallel(
            spark,
            [
                partial(fingerprint_versions, twin)
                for twin in shop.twins(spark, data_dir).values()
            ],
        )
    )
    fingerprint_a = F.max(when(col("version") == "A", col("fingerprint"))).over(
        Window.partitionBy("table_name")
    )
    return fingerprints_df.withColumn("same_as_a", col("fingerprint") == fingerprint_a)


def column_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile differences by column, including audit columns, to help decide which columns to exclude."""
    twins = shop.twins(spark, data_dir, excluded=())
    return union_all(
        compute_column_drift(twin).select(*literal_columns(table_name=name), "*")
        for name, twin in twins.items()
    )


def diff_on_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match buyers by email instead of ID to find those that a sync would duplicate."""
    return compare.match_on_business_key(
        shop.twin(spark, data_dir, shop.BUYER), ["email"]
    )


def diff_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the journal by full rows and their occurrence counts, since it has no usable key."""
    return compare.diff_duplicate_counts(shop.twin(spark, data_dir, shop.EVENT_JOURNAL))


def match_rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match A-only and B-only buyers that appear to be the same person under different IDs, and list ambiguous matches."""
    return linkage.match_rekeyed_rows(
        shop.twin(spark, data_dir, shop.BUYER), ["full_name", "email"]
    )


def _union_synced_rows(twin: Twin) -> DataFrame:
    return compare.union_sides(twin, twin.synced).withColumnRenamed("_side", "side")
