"""Utilities for running NumPy code on Arrow text batches, sliced to limit memory usage per task."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from evenkeel.sources.scratch import create_scratch_folder

MAX_SLICE_ROWS = 4096

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to all current and future executors through the shared scratch folder."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark, package_dir.name)
    archive_name = folder.uri.rpartition("/")[2] + ".zip"
    folder.create(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")
    _contexts_with_package.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to each batch's `text_slices`. `func` returns one value per text."""
    ship_package(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = []
        for text_slice in text_slices(texts, slice_bytes):
            results.append(func(text_slice))
            # Workers are reused across tasks and would otherwise hold their peak memory indefinitely.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, return_type)


def text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.LargeBinaryArray]:
    """Yield consecutive slices of whole texts as bytes. Nulls become empty; an oversized text gets its own slice."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right"))
            - 1
            - start
        )
        count = min(max(rows_within_limit, 1), MAX_SLICE_ROWS)
        yield texts.slice(start, count)
        start += count


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. For text `i`, `codes[offsets[i]:offsets[i + 1]]` holds indices into `distinct`."""

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.LargeBinaryArray, lower: bool = False) -> EncodedWords:
    """Split on ASCII whitespace and encode so callers process each distinct word once. `lower` lowercases A-Z."""
    strings = texts.view(pa.large_string())
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower else strings
    )
    encoded = word_lists.flatten().view(pa.large_binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, b"").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )
