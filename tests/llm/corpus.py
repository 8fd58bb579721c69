"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = ("ka", "lo", "mi", "ren", "tus", "o", "bel", "dra", "né", "vi", "shu", "pe")


def random_words(
    chance: random.Random, count: int, syllables: Iterable[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(chance.choices(list(syllables), k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def prose(
    chance: random.Random, count: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    return " ".join(random_words(chance, count, syllables)).capitalize() + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def apply_random_edits(
    chance: random.Random, text: str, num_edits: int, alphabet: str = "aké\U0001f600"
) -> str:
    """Apply `num_edits` random character insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        position = chance.randint(0, len(text))
        num_deleted, num_inserted = chance.choice([(0, 1), (1, 0), (1, 1)])
        text = (
            text[:position]
            + chance.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to the literal `mine` to simulate caller-defined columns."""
    return df.withColumns(dict.fromkeys(names, lit("mine")))
