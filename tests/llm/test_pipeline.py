"""Tests for the built-in jobs and the pipeline, using the dataset and synthetic cases."""

import random

import duckdb
import pytest
from pyspark.sql.functions import avg, expr
from evenkeel.llm import queries
from evenkeel.sources.scratch import materialize
from tests.llm.corpus import prose
from tests.support import assert_matches_sql, data_dir

FULL_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def network(spark, folder):
    return queries.build_quality_network(spark, folder)


@pytest.fixture(scope="module")
def planted(folder):
    """Return two clean documents, synthetic duplicates, low-quality text, a contaminated document, and edge cases."""
    clean_docs_sql = f"""SELECT text FROM '{folder}/documents.parquet' JOIN '{folder}/labels.parquet' USING (doc_id)
        WHERE quality = 1 AND n_chars > 3000 AND doc_id % 5 = 0 ORDER BY doc_id LIMIT 3"""
    first, second, third = (
        " ".join(text.split()[::-1])
        for (text,) in duckdb.sql(clean_docs_sql).fetchall()
    )
    [(item,)] = duckdb.sql(
        f"SELECT text FROM '{folder}/benchmark.parquet' LIMIT 1"
    ).fetchall()
    low_quality_text = " | ".join(prose(random.Random(1), 300).split())
    long_text = " ".join(third.split()[::2] * 100)
    texts = {
        1: first,
        2: second,
        3: first,
        4: f"{second} A new ending.",
        5: low_quality_text,
        6: f"{third} {item}",
        7: long_text,
    }
    # The inserted line break means this copy shares no lines with the original, but nearly all of its shingles.
    middle = second.index(" ", len(second) // 2)
    texts[9] = f"{second[:middle]}\n{second[middle + 1 :]} A new ending."
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()]
    return [*rows, rows[0], (8, None, None, None, None), (None, "", None, "", 0)]


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, folder):
    predictions_df = queries.predict_document_languages(spark, folder).join(
        queries.read(spark, folder, "documents"), "doc_id"
    )
    accuracy, confidence = (
        predictions_df.filter("held_out")
        .agg(expr("avg(int(lang = lang_pred))"), avg("score"))
        .first()
    )
    assert accuracy >= 0.98 and confidence == pytest.approx(accuracy, abs=0.05)


def test_quality_rules_match_labels_for_documents_meeting_min_length(spark, folder):
    result_df = queries.evaluate_quality_rules(spark, folder).join(
        queries.read(spark, folder, "labels"), "doc_id"
    )
    assert (
        result_df.filter("n_words >= 50")
        .agg(expr("avg(int(quality = int(kept)))"))
        .first()[0]
        >= 0.99
    )


def test_near_duplicates_match_brute_force_sql(spark):
    folder = data_dir("sf0.001")
    assert_matches_sql(
        queries.find_near_duplicates(spark, folder),
        queries.WORD_PAIR_GROUPS_SQL,
        folder,
    )
