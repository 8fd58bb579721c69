"""Sequence packing using best-fit decreasing, with an optimality gap reported for each partition.

Pieces are hash-partitioned into partitions of bounded size. Dual-feasible functions (Fekete and Schepers,
2001) give a lower bound on the number of sequences each partition needs. Partitions that reach the bound are
final. The others keep their full sequences, and their remaining sequences are reshuffled and repacked. Packing
uses only the lengths; piece contents are shuffled once, when they are joined with their placements.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from evenkeel.errors import InvalidParameter
from evenkeel.frames import union_all, unique_column_name
from evenkeel.llm.batches import lengths_to_offsets, ship_package
from evenkeel.llm.steps import Checkpointer
from evenkeel.sources.scratch import materialize

PLACEMENT_COLUMNS = ("sequence_id", "offset", "gap")

_PLACEMENT_SCHEMA = "item long, length long, sequence_id long, offset long, room long, gap long, saved long"
_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_size: int = 25_000, exchanges: int = 3
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` so that every sequence is contiguous and fits in `capacity`.

    Each row must have a `length` between 1 and `capacity`. `gap` is the number of sequences by which the
    partition that last packed the row exceeds its lower bound; 0 proves that partition is optimal. Duplicate
    rows are placed separately, and rows of equal length in stored order. Empty input produces no sequences.
    """
    id_col = unique_column_name(pieces, "item")
    indexed = materialize(
        pieces.drop(*PLACEMENT_COLUMNS).withColumn(
            id_col, monotonically_increasing_id()
        )
    )
    count, valid_count = indexed.agg(
        F.count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < count:
        raise InvalidParameter(
            f"{count - valid_count} pieces have no length from 1 to {capacity}"
        )

    def repack(partition: pa.Table) -> pa.Table:
        return _repack(partition, capacity)

    ship_package(pieces.sparkSession)
    pending = indexed.selectExpr(
        f"{id_col} AS item",
        "bigint(length) AS length",
        f"{id_col} AS sequence_id",
        "0L AS offset",
    )
    can_improve = expr("gap > 0 AND room > 0")
    finalised = []
    with Checkpointer(pieces.sparkSession) as checkpointer:
        for attempt in range(exchanges + 1):
            num_partitions = max(1, math.ceil(count / partition_size))
            partitioned = pending.withColumn(
                "part", pmod(xxhash64("sequence_id", lit(attempt)), lit(num_partitions))
            )
            packed = checkpointer.store(
                partitioned.groupBy("part").applyInArrow(repack, _PLACEMENT_SCHEMA)
            )
            count, max_saved = packed.agg(count_if(can_improve), F.max("saved")).first()
            if (
                not count
                or num_partitions == 1
                or attempt == exchanges
                or (attempt and not max_saved)
            ):
                break
            finalised.append(packed.filter(~can_improve))
            pending = packed.filter(can_improve)
        placements = materialize(
            union_all([*finalised, packed]).select(
                col("item").alias(id_col), *PLACEMENT_COLUMNS
            )
        )
    return indexed.join(placements, id_col).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into one row per sequence, with its `length` and ordered `ids` and `pieces`."""
    piece = struct("offset", "length", "doc_id", "piece")
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(piece)).alias("pieces"),
    )


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, into the fullest bin with enough space, and return each item's bin and offset.

    A bin's ID is the index of the first item placed in it.
    """
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for index, length in enumerate(lengths.tolist()):
        free_space, bin_id = capacity, index
        if (best_index := bisect_left(free_spaces, length)) < len(free_spaces):
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        bins[index], offsets[index] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `lengths`.

    A dual-feasible function rescales lengths so that any items that fit in one bin still do, which makes the
    rescaled total a valid bound. The identity and several staircase functions are each tried with every
    threshold: lengths below the threshold count as zero, and lengths that leave less free space than the
    threshold count as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    functions = [sizes]
    for num_steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (num_steps + 1), capacity)
        functions.append(
            np.where(remainder == 0, sizes * num_steps, quotient * capacity)
        )
    lower = np.arange((capacity + 1) // 2 + 1)
    upper = capacity - lower + 1
    full_bins = len(lengths) - lengths_to_offsets(counts)[upper]

    def compute_bound(rescaled: np.ndarray) -> int:
        prefix_sums = lengths_to_offsets(counts * rescaled)
        return int(
            (
                full_bins
                + -(-(prefix_sums[upper] - prefix_sums[lower]) // rescaled[capacity])
            ).max()
        )

    return max(map(compute_bound, functions))


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of complete sequences, keeping the current packing unless the new one uses fewer."""
    ordered = partition.sort_by([("length", "descending"), ("item", "ascending")])
    item_ids, lengths, sequence_ids, offsets = (
        ordered[name].to_numpy() for name in ("item", "length", "sequence_id", "offset")
    )
    bins, new_offsets = best_fit(lengths, capacity)
    old_bin_count = np.count_nonzero(offsets == 0)
    new_bin_count = np.count_nonzero(new_offsets == 0)
    if new_bin_count < old_bin_count:
        sequence_ids = item_ids[bins]
        offsets = new_offsets
    unique_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "room": capacity
            - np.bincount(sequence_indices, lengths).astype(np.int64)[sequence_indices],
            "gap": np.full(
                len(item_ids),
                len(unique_ids) - bin_count_lower_bound(lengths, capacity),
            ),
            "saved": np.full(len(item_ids), old_bin_count - len(unique_ids)),
        }
    )
