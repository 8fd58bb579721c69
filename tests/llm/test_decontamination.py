import random
import re

import pytest

from evenkeel.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "Which made-up river flows past the old mill of Kalomi?"


def brute_force_contamination(texts, items, rule):
    def tokenize(text):
        return re.findall(r"\w+", text.lower())

    def build_shingles(words, width):
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    for item_id, item_words in enumerate(map(tokenize, items)):
        width = min(len(item_words), rule.shingle_words)
        for doc_id, text in enumerate(
            texts if len(item_words) >= rule.min_item_words else []
        ):
            item_shingles = build_shingles(item_words, width)
            overlap = len(item_shingles & build_shingles(tokenize(text), width))
            if 100 * overlap >= rule.min_percent * len(item_shingles):
                yield doc_id, item_id, overlap / len(item_shingles)


@pytest.mark.parametrize(
    "rule",
    [ContainmentRule(), ContainmentRule(3, 50, max_broadcast_hashes=0)],
    ids=["usual", "joined"],
)
def test_contamination_matches_brute_force(spark, rule, as_if_large):
    rng, texts = random.Random(1), []
    items = [
        prose(rng, num_words)
        for num_words in (1, 3, 4, 5, 6, 9, 14, 20, 21, 36, 37, 70, 300)
    ] + ["la " * 30]
    for item in items:
        for fraction in (1, 0.9, 0.85, 0.8, 0.6, 0.5, 0.3):
            excerpt = ",\n".join(
                item.upper().split()[: round(fraction * len(item.split()))]
            )
            texts.append(
                f"{prose(rng, 50)} {excerpt} {prose(rng, rng.choice([1, 400]))}"
            )
    texts += [*items, " ".join(items)]
    matches_df = find_contamination(
        create_documents_df(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
        rule,
    )
    assert_same_rows(matches_df, brute_force_contamination(texts, items, rule))


def test_handles_nulls_duplicates_and_long_documents(spark):
    long_text = f"{prose(random.Random(2), 50_000)} {QUESTION}"
    clean = [(1, None), (2, ""), (3, "The old mill.")]
    contaminated = [(4, long_text), (None, QUESTION), *[(5, QUESTION)] * 2]
    documents_df = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, clean + contaminated),
        "item",
        "hash",
        "containment",
    )
    benchmark_df = with_extra_columns(
        create_df(
            spark,
            BENCHMARK_SCHEMA,
            [(1, QUESTION), (1, QUESTION), (2, None), (None, "")],
        ),
        "words",
    )
    flagged_df = flag_contamination(documents_df, benchmark_df).select(
        "doc_id", "contaminated", "n_items", "containment", "hash"
    )
    expected = [(row[0], False, 0, 0.0, "mine") for row in clean] + [
        (row[0], True, 1, 1.0, "mine") for row in contaminated
    ]
    assert_same_rows(flagged_df, expected)
    assert_same_rows(
        drop_contaminated(documents_df, benchmark_df),
        [(*row, "mine", "mine", "mine") for row in clean],
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [QUESTION]), create_df(spark, BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert flag_contamination(
        create_documents_df(spark, []),
        create_df(spark, BENCHMARK_SCHEMA, [(1, QUESTION)]),
    ).isEmpty()
