"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample with
FTRL-Proximal (McMahan et al., 2013), whose L1 penalty drives most n-gram weights to zero. A held-out split
of the sample is then used to calibrate the softmax by temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from evenkeel.llm.batches import ship_package, make_text_udf, text_slices
from evenkeel.llm.expressions import null_to_empty
from evenkeel.llm.sampling import balanced_sample

UNDETERMINED = "und"
MAX_NGRAM = 3

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 16
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters.

    The per-weight learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. `l1` and `l2` are the
    elastic-net penalties.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix. Row `i` is the slice `offsets[i]:offsets[i + 1]` of `buckets` and `values`. No row is empty."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def row(self, index: int) -> SparseRows:
        start, stop = self.offsets[index : index + 2]
        return SparseRows(
            np.array([0, stop - start]),
            self.buckets[start:stop],
            self.values[start:stop],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier.

    `weights` has one row per language. `slots` maps each n-gram bucket to a column; column 0 is all zeros.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: SparseRows) -> np.ndarray:
        slots = self.slots[features.buckets]
        starts = features.offsets[:-1]
        return np.stack(
            [
                np.add.reduceat(weights[slots] * features.values, starts)
                for weights in self.weights
            ],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        probs = _softmax(
            self.logits(tf_idf(texts, self.idf)).astype(float) / self.temperature
        )
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, pa.array(probs.max(axis=1))], ["language", "score"]
        )


def train_language_model(
    labelled: DataFrame, max_documents: int = 4000, ftrl: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns.

    The weights are fitted on at most `max_documents` full texts, balanced by language. Rows with a null
    language or no letters are ignored. If no rows remain, the model always predicts `und`.
    """
    examples = labelled.select("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    sample = balanced_sample(examples, "lang", max_documents)
    languages = tuple(sample.class_sizes)
    if not languages:
        return LanguageModel((), np.empty(0), np.empty(0), np.empty(0))
    idf = _inverse_document_frequencies(examples, sum(sample.class_sizes.values()))
    features, labels = _collect_vectors(sample.rows, idf, languages)

    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_FOLDS - 1 :: _CALIBRATION_FOLDS
            ]
        ] = True
    model = LanguageModel(
        languages,
        idf,
        *_fit_weights(
            features, labels, np.flatnonzero(~is_holdout), len(languages), ftrl
        ),
    )
    if not is_holdout.any():
        return model
    logits = np.concatenate(
        [model.logits(features.row(index)) for index in np.flatnonzero(is_holdout)]
    )
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score`, based only on each row's full `text`.

    Texts that are null or have no letters get `und` and a score of 0. Ties resolve to the language that
    sorts first. No shuffle is required.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "language string, score double"
    prediction = make_text_udf(
        spark, lambda texts: broadcast_model.value.predict(texts), schema, _SLICE_BYTES
    )("text")
    has_letter = null_to_empty("text").rlike(r"\p{L}")
    return documents.withColumns(
        {
            "lang_pred": when(has_letter, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letter, prediction["score"]).otherwise(0.0),
        }
    )


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams after lowercasing each text and padding it with a space at both ends."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << _BUCKET_BITS
    char_prefixes = np.repeat(row_prefixes[:-1], [len(text) for text in padded])
    hashes, keys = np.ones_like(code_points), []
    for shift in range(MAX_NGRAM):
        count = len(code_points) - shift
        hashes = (hashes[:count] + code_points[shift:]) * _MULTIPLIER
        hashes ^= hashes >> 15
        key = char_prefixes[:count] | (hashes * _MULTIPLIER) >> (32 - _BUCKET_BITS)
        keys.append(key[char_prefixes[:count] == char_prefixes[shift:]])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return SparseRows(
        np.searchsorted(unique_keys, row_prefixes),
        (unique_keys & (_BUCKETS - 1)).astype(np.intp),
        counts,
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors.

    Term frequencies are raw counts, so mixed-language texts are weighted towards their dominant language.
    """
    counts = ngram_counts(texts)
    values = counts.values.astype(np.float32) * idf[counts.buckets]
    norms = np.sqrt(np.add.reduceat(values * values, counts.offsets[:-1]))
    return replace(counts, values=values / np.repeat(norms, np.diff(counts.offsets)))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the softmax temperature that minimises log loss.

    Label smoothing (a total pseudocount of 0.5) keeps it from tending to 0 when all predictions are correct.
    """
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 0.5 / num_classes) / (
        num_examples + 0.5
    )
    temperatures = np.geomspace(0.02, 50, 200)
    losses = [
        -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()
        for temperature in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _inverse_document_frequencies(
    examples: DataFrame, num_documents: int
) -> np.ndarray:
    """Compute the smoothed IDF of each hash bucket.

    Each task emits at most one count per bucket, which bounds its shuffle output and the collected result
    regardless of how many texts it processes.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"], _SLICE_BYTES):
                np.add.at(doc_freqs, ngram_counts(texts).buckets, 1)
        seen_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"bucket": seen_buckets, "holders": doc_freqs[seen_buckets]}
        )

    ship_package(examples.sparkSession)
    partial_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "bucket long, holders long"
    )
    total_counts = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_BUCKETS)
    doc_freqs[total_counts["bucket"].to_numpy()] = total_counts["holders"].to_numpy()
    return (np.log((1 + num_documents) / (1 + doc_freqs)) + 1).astype(np.float32)


def _collect_vectors(
    sample: DataFrame, idf: np.ndarray, languages: tuple[str, ...]
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's TF-IDF vectors and labels in a deterministic order.

    Vector size is bounded regardless of text length.
    """

    def vectorise(texts: pa.Array) -> pa.StructArray:
        rows = tf_idf(texts, idf)
        arrays = [
            pa.ListArray.from_arrays(rows.offsets, data)
            for data in (rows.buckets.astype(np.int32), rows.values)
        ]
        return pa.StructArray.from_arrays(arrays, ["buckets", "values"])

    vector_udf = make_text_udf(
        sample.sparkSession,
        vectorise,
        "buckets array<int>, values array<float>",
        _SLICE_BYTES,
    )
    vectors = sample.select(
        "lang",
        xxhash64("text", "lang").alias("order"),
        vector_udf("text").alias("vector"),
    )
    table = vectors.select("lang", "order", "vector.*").toArrow().sort_by("order")
    buckets = table["buckets"].combine_chunks()
    values = table["values"].combine_chunks()
    labels = np.array(
        [languages.index(language) for language in table["lang"].to_pylist()], int
    )
    return (
        SparseRows(
            buckets.offsets.to_numpy(),
            buckets.values.to_numpy(),
            values.values.to_numpy(),
        ),
        labels,
    )


def _fit_weights(
    features: SparseRows,
    labels: np.ndarray,
    train_indices: np.ndarray,
    num_classes: int,
    ftrl: FtrlConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-Proximal on the rows at `train_indices` and return the model's `slots` and `weights`.

    Following McMahan et al., `z` accumulates the adjusted gradients and `n` the squared gradients.
    """
    seen_buckets = np.unique(features.buckets)
    bucket_to_feature = np.zeros(_BUCKETS, np.intp)
    bucket_to_feature[seen_buckets] = np.arange(len(seen_buckets))
    z, n = np.zeros((2, len(seen_buckets), num_classes), np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -ftrl.l1, ftrl.l1)
        return -soft_thresholded / ((ftrl.beta + np.sqrt(n)) / ftrl.alpha + ftrl.l2)

    rng = np.random.default_rng(0)
    for _ in range(ftrl.epochs):
        for index in rng.permutation(train_indices):
            row = features.row(index)
            feature_ids = bucket_to_feature[row.buckets]
            old_z = z.take(feature_ids, axis=0)
            old_n = n.take(feature_ids, axis=0)
            weights = compute_weights(old_z, old_n)
            error = _softmax(row.values @ weights)
            error[labels[index]] -= 1
            gradient = np.outer(row.values, error)
            n[feature_ids] = new_n = old_n + gradient**2
            z[feature_ids] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / ftrl.alpha * weights
            )

    weights = compute_weights(z, n)
    is_nonzero = weights.any(axis=1)
    slots = np.zeros(_BUCKETS, np.intp)
    slots[seen_buckets[is_nonzero]] = 1 + np.arange(is_nonzero.sum())
    return slots, np.ascontiguousarray(np.pad(weights[is_nonzero], ((1, 0), (0, 0))).T)
