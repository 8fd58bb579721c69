"""A byte-level convolutional network in NumPy that predicts the probability that a document is high quality.

Each document is split into overlapping chunks. A chunk passes through a byte embedding, a convolution, max
pooling and a hidden layer to produce a logit. The document's probability is the sigmoid of its mean chunk
logit. Low-quality text is detected both by the filters it activates and, when it is repetitive, by the many
filters it leaves inactive.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from evenkeel.llm.batches import lengths_to_offsets, make_text_udf
from evenkeel.llm.sampling import balanced_sample

CHUNK_BYTES = 256
CHUNK_STRIDE = 240
FILTER_BYTES = 5

_PADDING_ID = 256
_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 32
_SLICE_BYTES = 1 << 20
# Sized so that a batch's convolution windows fit in the CPU cache.
_CHUNKS_PER_BATCH = 12


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most `max_documents` are sampled, each with `chunks_per_document` chunks spaced evenly over its full text.
    """

    max_documents: int = 4000
    chunks_per_document: int = 12
    steps: int = 600
    documents_per_step: int = 32
    chunks_per_step: int = 3
    learning_rate: float = 0.01
    seed: int = 0


class QualityNetwork(NamedTuple):
    """Network parameters. Also used to hold their gradients, which have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution windows of byte embeddings, indexed by position and chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        return sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ].swapaxes(0, 1)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        return (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *windows.shape[:2], -1
        )

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logit for each chunk."""
        activations = np.maximum(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias, 0
        )
        return activations, activations @ self.output + self.output_bias

    def probabilities(self, texts: pa.Array) -> pa.Array:
        chunks, counts = chunk_texts(texts)
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [self.responses(self.windows(batch)).max(axis=0) for batch in batches]
        )
        logits = self.head(pooled)[1].astype(float)
        return pa.array(
            _sigmoid(np.add.reduceat(logits, lengths_to_offsets(counts)[:-1]) / counts)
        )

    def gradient(self, documents: np.ndarray, targets: np.ndarray) -> QualityNetwork:
        """Compute the gradient of the mean log loss. All documents must have the same number of chunks."""
        num_documents, chunks_per_document, _ = documents.shape
        chunks = documents.reshape(-1, CHUNK_BYTES)
        windows = self.windows(chunks)
        responses = self.responses(windows)
        argmax = responses.argmax(axis=0)
        pooled = responses.max(axis=0)
        chunk_indices = np.arange(len(chunks))[:, None]
        activations, logits = self.head(pooled)

        errors = (
            _sigmoid(logits.reshape(num_documents, chunks_per_document).mean(axis=1))
            - targets
        )
        grad_logits = np.repeat(errors / len(chunks), chunks_per_document).astype(
            logits.dtype
        )
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        argmax_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            chunk_indices, argmax
        ].ravel()
        return QualityNetwork(
            embedding=np.stack(
                [
                    np.bincount(argmax_bytes, grad, _PADDING_ID + 1)
                    for grad in grad_windows.T
                ],
                axis=1,
            ),
            filters=np.einsum(
                "cfw,cf->wf", windows[argmax, chunk_indices], grad_pooled
            ),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=(pooled + self.filter_bias).T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=activations.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )


def train_quality_network(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityNetwork:
    """Train on a bounded sample of documents using `labels(doc_id, quality)`, where 1 is good and 0 is bad.

    Other label values and labels with no matching document are ignored. If fewer than two classes remain,
    the network predicts the smoothed positive class prior for every text.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sample = balanced_sample(valid_labels, "quality", config.max_documents)
    examples, targets = _collect_chunks(
        documents, sample.rows, config.chunks_per_document
    )
    network = init_network(np.random.default_rng(config.seed))
    if len(set(targets)) == 2:
        _train_with_adam(network, examples, targets, config)
    else:
        network.output[:] = 0
    # Training batches are class-balanced, so adjust the bias to restore the true class prior.
    network.output_bias[:] += np.log(
        (sample.class_sizes.get(1, 0) + 1) / (sample.class_sizes.get(0, 0) + 1)
    )
    return network


def score_quality(
    documents: DataFrame, network: QualityNetwork, output_col: str = "score"
) -> DataFrame:
    """Add `output_col` with the probability that each row's full `text` is high quality.

    Null and empty texts are scored as a single chunk of padding. No shuffle is required.
    """
    score_udf = make_text_udf(
        documents.sparkSession, network.probabilities, "double", _SLICE_BYTES
    )
    return documents.withColumn(output_col, score_udf("text"))


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks and return the chunks and the chunk count per text.

    The last chunk is aligned to the end of its text. Texts shorter than one chunk are padded.
    """
    contents = texts.to_pylist()
    lengths = np.array([len(content) for content in contents])
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 + -(-last_start // CHUNK_STRIDE)
    text_ids = np.repeat(np.arange(len(contents)), counts)
    starts = np.minimum(
        (np.arange(len(text_ids)) - lengths_to_offsets(counts)[text_ids])
        * CHUNK_STRIDE,
        last_start[text_ids],
    )
    data = np.frombuffer(b"".join([*contents, bytes(CHUNK_BYTES)]), np.uint8)
    chunks = sliding_window_view(data, CHUNK_BYTES)[
        lengths_to_offsets(lengths)[text_ids] + starts
    ].astype(np.int16)
    for index in np.flatnonzero(lengths[text_ids] < CHUNK_BYTES):
        chunks[index, lengths[text_ids[index]] :] = _PADDING_ID
    return chunks, counts


def init_network(rng: np.random.Generator) -> QualityNetwork:
    def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims)).astype(np.float32)

    return QualityNetwork(
        embedding=rng.normal(0, 1, (_PADDING_ID + 1, _EMBEDDING_SIZE)).astype(
            np.float32
        ),
        filters=init_weights(FILTER_BYTES * _EMBEDDING_SIZE, _FILTERS),
        # Centre the max-pooled responses, which are close to 2 at initialisation.
        filter_bias=np.full(_FILTERS, -2, np.float32),
        hidden=init_weights(_FILTERS, _HIDDEN_UNITS),
        hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
        output=init_weights(_HIDDEN_UNITS),
        output_bias=np.zeros(1, np.float32),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _collect_chunks(
    documents: DataFrame, sample: DataFrame, chunks_per_document: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect evenly spaced chunks and the label of each sampled document, in a deterministic order."""

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks, counts = chunk_texts(texts)
        indices = lengths_to_offsets(counts)[:-1, None] + np.linspace(
            0, counts - 1, chunks_per_document, axis=1
        ).round().astype(int)
        return pa.array([chunks[rows].tobytes() for rows in indices], pa.binary())

    chunk_udf = make_text_udf(
        documents.sparkSession, sample_chunks, "binary", _SLICE_BYTES
    )
    labelled = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    chunked = labelled.select("doc_id", "quality", chunk_udf("text").alias("chunks"))
    deduplicated = chunked.groupBy("doc_id", "quality").agg(
        F.min("chunks").alias("chunks")
    )
    rows = sorted(deduplicated.select("chunks", "quality").collect())
    examples = np.frombuffer(b"".join(row.chunks for row in rows), np.int16).reshape(
        -1, chunks_per_document, CHUNK_BYTES
    )
    return examples, np.array([row.quality for row in rows])


def _train_with_adam(
    network: QualityNetwork,
    examples: np.ndarray,
    targets: np.ndarray,
    config: TrainingConfig,
) -> None:
    """Train the network in place on class-balanced batches, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    class_indices = [np.flatnonzero(targets == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch = np.concatenate(
            [
                rng.choice(indices, config.documents_per_step // 2)
                for indices in class_indices
            ]
        )
        chunk_indices = rng.integers(
            examples.shape[1], size=(len(batch), config.chunks_per_step)
        )
        gradients = network.gradient(
            examples[batch[:, None], chunk_indices], targets[batch]
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for param, grad, m, v in zip(network, gradients, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
