"""Predefined corpus jobs. Each takes a session and a data directory and applies one operator to a whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from evenkeel.llm.decontamination import flag_contamination
from evenkeel.llm.language import identify_languages, train_language_model
from evenkeel.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from evenkeel.llm.packing import pack_pieces
from evenkeel.llm.quality_classifier import (
    QualityNetwork,
    score_quality,
    train_quality_network,
)
from evenkeel.llm.quality_rules import LINE_RULES, apply_quality_rules
from evenkeel.llm.sampling import in_fold
from evenkeel.llm.tokens import tokenize_to_pieces

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# The held-out test fold for each model, as (number of folds, fold index).
LANGUAGE_TEST_FOLD = (4, 2)
QUALITY_TEST_FOLD = (5, 0)

# DuckDB reference query for `find_near_duplicates`. Compares all pairs of documents that share a shingle.
WORD_PAIR_GROUPS_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    sets AS (
        SELECT doc_id, CASE WHEN len(words) < 2 THEN words
            ELSE list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words[:-2], words[2:])]) END AS shingles
        FROM worded
    ),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM sets UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. The `held_out` fold (25%) is excluded from training."""
    documents = read(spark, data_dir, "documents").withColumn(
        "held_out", in_fold("doc_id", *LANGUAGE_TEST_FOLD)
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def flag_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and containment score."""
    flagged = flag_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "containment")


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level cleaning to every document and return its `kept` flag and quality metrics."""
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    cleaning_cols = [*(f"n_{rule}_lines" for rule in LINE_RULES), "lost_chars"]
    return apply_quality_rules(read(spark, data_dir, "documents")).select(
        "doc_id", *base_cols, "kept", *cleaning_cols
    )


def build_quality_network(spark: SparkSession, data_dir: str) -> QualityNetwork:
    """Train the quality network on the labelled documents in `data_dir`, excluding the test fold."""
    labels = read(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *QUALITY_TEST_FOLD)
    )
    return train_quality_network(read(spark, data_dir, "documents"), labels)


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. Labels in the `held_out` fold (20%) are excluded from training."""
    scored = score_quality(
        read(spark, data_dir, "documents"), build_quality_network(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold("doc_id", *QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        predicted,
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity of at least 0.8 and mark the first in each group as kept."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_to_pieces(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def build_packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece to a training sequence, replacing its token ids with a CRC-32 checksum."""
    pieces = build_training_pieces(read(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
