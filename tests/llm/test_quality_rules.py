import random
import re
from collections import Counter

from pyspark.sql.functions import col

from evenkeel.llm.quality_rules import apply_quality_rules, first_failed_rule
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    prose,
    split_words,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic lines, including boilerplate and low-quality text, mapped to the first rule they fail.
LINE_CASES = {
    "A plain sentence, with a comma.": None,
    "": None,
    " \t": None,
    "Wow!! That was the only run of marks in a rather long and calm sentence.": None,
    "a line without any full stop that is nevertheless long enough to be prose": None,
    "If a > b holds for all of these made-up numbers, the claim follows.": None,
    "All rights reserved. "
    + "That phrase is discussed here at some length. " * 5: None,
    "Copyright 2031 Kalomi. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "Home | News | Shop | About.": "navigation",
    "Start > Garden > Tools": "navigation",
    "  Read More ": "navigation",
    "Latest posts": "punctuation",
    "BUY!! NOW!! CHEAP### and good.": "punctuation",
}


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_counts_match_brute_force(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "é\U0001f600 ",
        "#",
        "<\t",
        "\n",
        "\n",
        " ",
        "\u00a0",
        "\r",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        prose(rng, 49),
        prose(rng, 50),
        prose(rng, 60_000),
        "la " * 60_000,
    ]
    result_df = apply_quality_rules(create_documents_df(spark, texts)).select(
        "doc_id", *BASE_COLUMNS
    )
    assert_same_rows(
        result_df,
        [(doc_id, *expected_base_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_reports_first_failed_rule_for_each_line(spark):
    assert_same_rows(
        create_documents_df(spark, LINE_CASES).select(
            "text", first_failed_rule(col("text"))
        ),
        LINE_CASES.items(),
    )


def test_removes_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    body = prose(random.Random(2), 80)
    menu = " | ".join(f"Link{i}" for i in range(60))
    rows = [
        (1, f"Menu\n{body}\n\nPrivacy policy."),
        *[(None, f"{body}\n{menu}")] * 2,
        (3, "Too short."),
        (4, None),
    ]
    result_df = apply_quality_rules(
        with_extra_columns(create_df(spark, DOCUMENTS_SCHEMA, rows), "kept", "by_word")
    )
    assert_same_rows(
        result_df.select(
            "doc_id",
            "clean_text",
            "lost_chars",
            "n_navigation_lines",
            "base_failed",
            "kept",
            "by_word",
        ),
        [
            (1, f"{body}\n", 19, 1, False, True, "mine"),
            *[(None, body, len(menu), 1, False, False, "mine")] * 2,
            (3, "Too short.", 0, 0, True, False, "mine"),
            (4, "", 0, 0, True, False, "mine"),
        ],
    )


def test_empty_table(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).isEmpty()
