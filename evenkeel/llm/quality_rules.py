"""Rule-based quality filtering using only native Spark expressions.

Lines that fail a rule are removed, then each document is checked for how much of its text was removed.
All operations are per row, so no shuffle is required.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from evenkeel.frames import unique_column_name
from evenkeel.functions.columns import any_of
from evenkeel.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    bind,
    extract_matches,
    null_to_empty,
    index_range,
)

LINE_RULES = ("boilerplate", "navigation", "punctuation")

# Lowercase phrases found in legal notices, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright ",
    "licensed under",
    "spdx-license-identifier",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

# Lowercase link labels that count as navigation when they appear alone on a line.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "read more",
    "back to top",
    "skip to content",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "share",
)

_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r" [|>»›•·] "
_PUNCTUATION_RUN = r"[!?#*$%&]{2,}"
_SENTENCE_END = r"[.!?…。！？؟।:]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Settings for line-level and document-level quality filters.

    Each line is flagged by the first rule it matches. Blank lines are never flagged.

    boilerplate: has at most `max_notice_chars` characters and contains one of the `boilerplate` phrases.
    navigation: is one of the `menu_entries`, or has at least one separator such as `|` per `words_per_mark` words.
    punctuation: has at least one run such as `!!` or `###` per `words_per_mark` words, or has fewer than
        `min_fragment_words` words and no sentence-ending punctuation.

    A document fails the base check if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    of its words are in repeated n-grams. Otherwise it is kept unless flagged lines make up more than
    `max_lost_percent` of its text.
    """

    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    menu_entries: tuple[str, ...] = MENU_ENTRIES
    words_per_mark: int = 5
    min_fragment_words: int = 12
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `clean_text`, the `base_failed` and `kept` flags, and the underlying quality metrics.

    Metrics on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (duplicates of an earlier
    line) and `n_repeat_words` (words in a trigram that occurs more than once). Metrics from line filtering:
    `n_<rule>_lines` and `lost_chars`. A null text is treated as empty and therefore fails the base check.
    """
    text = null_to_empty("text")
    struct_cols = {
        unique_column_name(documents, "by_word"): bind(
            extract_matches(text, WORD_PATTERN), _word_counts
        ),
        unique_column_name(documents, "by_line"): bind(
            split(text, "\n"), lambda lines: _clean_lines(lines, rules)
        ),
    }
    df = documents.withColumns(struct_cols)
    metrics = {
        name: col(column)[name]
        for column in struct_cols
        for name in df.schema[column].dataType.names
    }
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
    exceeds_removal_limit = 100 * metrics[
        "lost_chars"
    ] > rules.max_lost_percent * length(text).cast("long")
    flags = {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_removal_limit}
    return df.withColumns(
        {**metrics, "n_symbols": _count_matches(text, _SYMBOL), **flags}
    ).drop(*struct_cols)


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of `LINE_RULES` that the line fails, or null. Cheaper checks run before counting words."""

    def has_high_density(pattern: str) -> Column:
        return line.rlike(pattern) & (
            _count_matches(line, pattern) * rules.words_per_mark
            >= _count_matches(line, WORD_PATTERN)
        )

    has_phrase = bind(
        F.lower(line),
        lambda lower: any_of(lower.contains(phrase) for phrase in rules.boilerplate),
    )
    menu_pattern = "|".join(map(re.escape, rules.menu_entries)) or "(?!)"
    is_fragment = ~line.rlike(_SENTENCE_END) & _count_matches(
        line, WORD_PATTERN
    ).between(1, rules.min_fragment_words - 1)
    return (
        when((length(line) <= rules.max_notice_chars) & has_phrase, "boilerplate")
        .when(
            line.rlike(rf"(?i)^\s*(?:{menu_pattern})\s*$")
            | has_high_density(_MENU_SEPARATOR),
            "navigation",
        )
        .when(is_fragment | has_high_density(_PUNCTUATION_RUN), "punctuation")
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    def count_duplicates(text_lines: Column) -> Column:
        return _array_size(text_lines) - _array_size(array_distinct(text_lines))

    def build_result(failures: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return _array_size(
                F.filter(failures, lambda failure: failure == rule)
            ).alias(f"n_{rule}_lines")

        removed_lines = F.filter(lines, lambda _, index: failures[index].isNotNull())
        return struct(
            bind(
                F.filter(lines, lambda line: line.rlike(WORD_PATTERN)), count_duplicates
            ).alias("n_dup_lines"),
            *map(count_failures, LINE_RULES),
            array_sum(removed_lines, length).alias("lost_chars"),
            array_join(
                F.filter(lines, lambda _, index: failures[index].isNull()), "\n"
            ).alias("clean_text"),
        )

    return bind(
        transform(lines, lambda line: first_failed_rule(line, rules)), build_result
    )


def _word_counts(words: Column) -> Column:
    return struct(
        _array_size(words).alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting makes identical trigrams adjacent. Each occurrence contributes its three words, or only those
    before the next repeated trigram if they overlap. A trigram is encoded as a string with its position
    appended as the last token, because Spark sorts structs far more slowly.
    """
    num_ngrams = size(words) - _REPEAT_WINDOW + 1

    def encode_ngram(start: Column) -> Column:
        return concat_ws(
            " ",
            *(words[start + shift] for shift in range(_REPEAT_WINDOW)),
            start.cast("string"),
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def equals_next(index: Column) -> Column:
            ngram, next_ngram = (
                substring_index(sorted_ngrams[index + step], " ", _REPEAT_WINDOW)
                for step in (0, 1)
            )
            return ngram == next_ngram

        def get_pair_starts(index: Column) -> Column:
            return array(
                *(
                    substring_index(sorted_ngrams[index + step], " ", -1).cast("int")
                    for step in (0, 1)
                )
            )

        return sort_array(
            flatten(
                transform(
                    F.filter(index_range(num_ngrams - 1), equals_next), get_pair_starts
                )
            )
        )

    def count_covered_words(starts: Column) -> Column:
        def span_length(index: Column) -> Column:
            return least(get(starts, index + 1) - starts[index], lit(_REPEAT_WINDOW))

        return array_sum(index_range(size(starts)), span_length)

    return bind(
        bind(
            sort_array(transform(index_range(num_ngrams), encode_ngram)),
            find_repeat_starts,
        ),
        count_covered_words,
    )
