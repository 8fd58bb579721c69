import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.llm.language import (
    FtrlConfig,
    fit_temperature,
    identify_languages,
    ngram_counts,
    train_language_model,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    prose,
    with_extra_columns,
)
from tests.support import create_df

# Three synthetic languages, two of which share half their syllables.
LANGUAGE_SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren"),
    "bb": ("ka", "lo", "sch", "ü"),
    "cc": ("да", "ло", "ми", "ст"),
}
LABELLED_SCHEMA = "text string, lang string"


def texts(seed, count):
    rng = random.Random(seed)
    return [
        (prose(rng, 25, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("123", "zz"),
        ("kalo mi", None),
        *[("kalo renmi", "aa")] * 50,
    ]
    return create_df(spark, LABELLED_SCHEMA, texts(1, 40) + edge_cases)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_identifies_language_of_held_out_texts_with_confidence(spark, model):
    predictions = identify_languages(
        create_df(spark, LABELLED_SCHEMA, texts(2, 30)), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = random.Random(3)
    mixed_text = prose(rng, 5000, LANGUAGE_SYLLABLES["aa"]) + prose(
        rng, 60_000, LANGUAGE_SYLLABLES["cc"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 -- 34"),
        (4, mixed_text),
        (None, "schü üsch"),
        (None, "schü üsch"),
    ]
    predictions = identify_languages(
        with_extra_columns(
            create_df(spark, DOCUMENTS_SCHEMA, rows), "score", "language"
        ),
        model,
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "bb",
        "bb",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert {row.language for row in predictions} == {"mine"}


def test_large_l1_penalty_zeroes_weights_and_ties_resolve_to_first_language(
    spark, labelled
):
    zero_weight_model = train_language_model(
        labelled, max_documents=30, ftrl=FtrlConfig(l1=1e6)
    )
    assert zero_weight_model.weights.shape == (3, 1)
    (row,) = identify_languages(
        create_documents_df(spark, ["да ло"]), zero_weight_model
    ).collect()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def test_empty_tables(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
    untrained_model = train_language_model(create_df(spark, LABELLED_SCHEMA))
    assert (
        identify_languages(create_documents_df(spark, ["kalo"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_ngram_counts_match_brute_force():
    samples = ["Abab äb", "", "\U0001f600\U0001f600\U0001f600"]
    counts = ngram_counts(pa.array([text.encode() for text in samples]))
    for row_index, text in enumerate(f" {text.lower()} " for text in samples):
        expected = Counter(
            text[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(text) - size + 1)
        )
        assert sorted(counts.row(row_index).values) == sorted(expected.values())


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 1.5, (5000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
