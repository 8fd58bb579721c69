import random
from itertools import combinations

import numpy as np
import pytest

from evenkeel.llm import superminhash
from evenkeel.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from evenkeel.llm.steps import Checkpointer
from evenkeel.llm.union_find import find_connected_components
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    prose,
    split_words,
    with_extra_columns,
    random_words,
)
from tests.support import assert_same_rows, create_df


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(texts, width):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
            }
            - {()}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in roots.items()
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate clusters near the similarity threshold, a transitive chain, a template with long suffixes, and edge cases."""
    rng, corpus = random.Random(1), []
    for num_copies, max_edits in [(90, 9), (8, 6), (5, 6), (2, 1)]:
        original = random_words(rng, 100)
        for _ in range(num_copies):
            edits = dict(
                zip(
                    rng.sample(range(100), rng.randint(0, max_edits)),
                    random_words(rng, 9),
                )
            )
            corpus.append(
                " ".join(edits.get(i, word) for i, word in enumerate(original))
            )
    chain_words = random_words(rng, 300)
    template = prose(rng, 80)
    corpus += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)
    ]
    corpus += [f"{template} {prose(rng, rng.randint(8, 25))}" for _ in range(60)]
    long_text = prose(rng, 30_000)
    corpus += [
        long_text,
        long_text + " more",
        None,
        "",
        "",
        " \t\n",
        "Word",
        " word\n",
        "É",
        "é",
        "a b",
        "b a",
    ]
    corpus += ["a b c d e f", "a b c d e"]
    rng.shuffle(corpus)
    return corpus


def test_bigram_groups_match_brute_force(spark, texts):
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, texts), SimilarityConfig(2)),
        brute_force_near_dedup(texts, 2),
    )


def test_default_groups_match_brute_force_without_broadcast(
    spark, texts, as_if_large, monkeypatch
):
    monkeypatch.setattr("evenkeel.llm.near_dedup._COMMONEST_SHINGLES", 120)
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, texts)),
        brute_force_near_dedup(texts, 5),
    )


def test_dedup_preserves_columns_repeated_rows_and_null_ids(spark):
    rows = [
        (5, "same text"),
        (5, "same text"),
        (7, "SAME text"),
        (7, "SAME text"),
        (None, "same text"),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(create_df(spark, DOCUMENTS_SCHEMA, rows), "kept", "node")
    )
    assert_same_rows(
        deduplicated_df, [(*row, "mine", "mine") for row in rows if row[0] != 7]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_union_find_merges_components_across_tasks(spark):
    chain = random.Random(2).sample(range(200), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 900) for node in range(300, 400)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Checkpointer(spark) as checkpointer:
        roots_df = find_connected_components(
            checkpointer, create_df(spark, "a long, b long", edges), links_per_task=60
        )
        assert_same_rows(
            roots_df, [(node, root) for node, root in expected.items() if node != root]
        )


def test_early_stopping_matches_minimum_over_full_permutations():
    elements = np.random.default_rng(0).integers(2**63, size=40, dtype=np.uint64)
    singleton_signatures = superminhash.compute_signatures(
        list(elements.reshape(-1, 1)), 64
    )
    assert (np.sort(singleton_signatures >> 32, axis=1) == np.arange(64)).all()
    assert (
        superminhash.compute_signatures([elements], 64)[0]
        == singleton_signatures.min(axis=0)
    ).all()


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**63, size=(600, 60), dtype=np.uint64)
    signatures_a, signatures_b = (
        superminhash.compute_signatures(list(sets), 128)
        for sets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128
