import random

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.llm.quality_classifier import (
    CHUNK_BYTES,
    FILTER_BYTES,
    QualityNetwork,
    TrainingConfig,
    chunk_texts,
    init_network,
    score_quality,
    train_quality_network,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    prose,
    with_extra_columns,
    random_words,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, quality int"


def junk(chance, count):
    """Generate synthetic low-quality text."""
    words = random_words(chance, count)
    return chance.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * count)]
    )


def generate_mixed_quality_texts(seed, count):
    """Generate texts that are low quality at even indices and high quality at odd indices."""
    rng = random.Random(seed)
    return [(prose if i % 2 else junk)(rng, rng.randint(40, 150)) for i in range(count)]


@pytest.fixture(scope="module")
def network(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (0, 0),
        (200, None),
        (999, 1),
        (None, 0),
    ]
    documents_df = create_documents_df(
        spark, [*generate_mixed_quality_texts(1, 200), None]
    )
    return train_quality_network(
        documents_df, create_df(spark, LABELS_SCHEMA, labels), TrainingConfig(steps=150)
    )


def test_classifies_held_out_documents(spark, network):
    scored_rows = score_quality(
        create_documents_df(spark, generate_mixed_quality_texts(2, 200)), network
    ).collect()
    assert (
        np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in scored_rows]) >= 0.97
    )


def test_scores_full_text_and_handles_edge_cases(spark, network):
    rng = random.Random(3)
    mixed_text = prose(rng, 2000) + " | ".join(random_words(rng, 40_000))
    rows = [
        (1, None),
        (2, ""),
        (3, mixed_text),
        (4, prose(rng, 40_000)),
        (None, "Lo."),
        (None, "Lo."),
    ]
    scored_rows = score_quality(
        with_extra_columns(create_df(spark, DOCUMENTS_SCHEMA, rows), "score", "chunks"),
        network,
    ).collect()
    null_score, empty_score, mixed_score, clean_score, short_score, duplicate_score = (
        row.score for row in scored_rows
    )
    assert 0 <= null_score <= 1 and (null_score, short_score) == pytest.approx(
        (empty_score, duplicate_score), abs=1e-5
    )
    assert mixed_score < 0.3 < clean_score
    assert {row.chunks for row in scored_rows} == {"mine"}


def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, network):
    assert score_quality(create_documents_df(spark, []), network).isEmpty()
    documents_df = create_documents_df(spark, ["Kalo mi.", "!! !!"])
    for labels, expected in [([], 0.5), ([(0, 1), (1, 1)], 0.75)]:
        scored_df = score_quality(
            documents_df,
            train_quality_network(
                documents_df, create_df(spark, LABELS_SCHEMA, labels)
            ),
        )
        assert [row.score for row in scored_df.collect()] == pytest.approx(
            [expected] * 2
        )


@pytest.mark.parametrize(
    "length", [5, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 496, 497, 3000]
)
def test_chunks_cover_every_convolution_window(length):
    text = random.Random(length).randbytes(length)
    chunks, counts = chunk_texts(pa.array([b"before", text, b""]))
    windows = np.lib.stride_tricks.sliding_window_view(
        chunks[1:-1], FILTER_BYTES, axis=1
    ).reshape(-1, FILTER_BYTES)
    assert counts.sum() == len(chunks)
    assert {bytes(window.tolist()) for window in windows if window.max() < 256} == {
        text[i : i + FILTER_BYTES] for i in range(length - FILTER_BYTES + 1)
    }


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = QualityNetwork(*(param.astype(float) for param in init_network(rng)))
    texts = pa.array([rng.bytes(400) for _ in range(4)])
    targets = np.array([0, 1, 1, 0])
    gradient = network.gradient(
        chunk_texts(texts)[0].reshape(4, -1, CHUNK_BYTES), targets
    )

    def compute_loss(**overrides):
        return -np.log(
            abs(
                1
                - targets
                - network._replace(**overrides).probabilities(texts).to_numpy()
            )
        ).mean()

    for name, param in network._asdict().items():
        step = 1e-7 * rng.normal(size=param.shape)
        finite_difference = (
            compute_loss(**{name: param + step}) - compute_loss(**{name: param - step})
        ) / 2
        assert (getattr(gradient, name) * step).sum() == pytest.approx(
            finite_difference, rel=1e-3
        ), name
