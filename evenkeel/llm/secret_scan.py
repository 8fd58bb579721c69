"""Credential detection and redaction. High-recall regexes find candidates, and a random forest classifies them.

The forest is trained on labelled findings. Its features are a candidate's length, entropy, character class
transitions, dictionary word coverage, and the words in its path and surrounding context.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from evenkeel.frames import unique_column_name
from evenkeel.llm.batches import ship_package, split_words, text_slices
from evenkeel.llm.expressions import null_to_empty
from evenkeel.llm.forest import Forest, fit_forest
from evenkeel.llm.frequent import most_frequent
from evenkeel.llm.sampling import balanced_sample
from evenkeel.llm.steps import Checkpointer

# Candidate regexes, most specific first. Each has a single capture group, which matches the candidate value.
CANDIDATE_PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\r\n]{14,}[A-Za-z0-9+/=])",
    "web_token": r"\b(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})",
    "vendor_key": r"\b((?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|xox[abprs]-|[sr]k_live_|sk-)[\w-]{16,})",
    "url_password": r"://[^\s:/@]+:([^\s:/@]{3,})@",
    "assignment": r"""(?i:password|passwd|pwd|secret|token|key)["']? ?[:=] ?["']?([^\s"',;]{6,})""",
    "random_text": r"([A-Za-z0-9+_-]{20,}=*)",
}

REDACTION = "[SECRET]"
CONTEXT_CHARS = 60

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in CANDIDATE_PATTERNS.items()
}
# Long words are common, so a `random_text` match must also contain a digit adjacent to a letter.
_MIXED_ALNUM_PATTERN = r"[0-9][A-Za-z]|[A-Za-z][0-9]"
_PREFILTER_PATTERN = "|".join(
    _MIXED_ALNUM_PATTERN if kind == "random_text" else pattern
    for kind, pattern in CANDIDATE_PATTERNS.items()
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CHAR_TO_CLASS = {
    char: class_index
    for class_index, chars in enumerate(_CHAR_CLASSES)
    for char in chars
}
_NEIGHBOURS = 3
_DICTIONARY_WORD_LENGTHS = range(4, 13)
_SLICE_BYTES = 1 << 22

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "length": pa.int32(),
        "probability": pa.float64(),
        "secret": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"findings": pa.list_(_FINDING_TYPE), "redacted": pa.string()}
)


class Candidate(NamedTuple):
    """A potential secret `value`, its surrounding context, and the path or source of its document."""

    path: str
    before: str
    value: str
    after: str

    def cues(self) -> set[str]:
        """Return the path words and the nearest context words on each side, prefixed with their location."""
        context_words = {
            "path": _WORD_PATTERN.findall(self.path),
            "before": _WORD_PATTERN.findall(self.before)[-_NEIGHBOURS:],
            "after": _WORD_PATTERN.findall(self.after)[:_NEIGHBOURS],
        }
        return {
            f"{location}:{word.lower()}"
            for location, words in context_words.items()
            for word in words
        }


@dataclass(frozen=True)
class CandidateFeatures:
    """Extracts numeric features from candidates. `cues` is the vocabulary of path and context words."""

    dictionary: frozenset[str]
    cues: tuple[str, ...]

    def matrix(self, candidates: list[Candidate]) -> np.ndarray:
        return np.array([self._describe(candidate) for candidate in candidates], float)

    def dictionary_coverage(self, value: str) -> float:
        """Return the fraction of characters covered by at least one dictionary word."""
        lower, covered = value.lower(), set()
        for start in range(len(lower)):
            if lower[start : start + _DICTIONARY_WORD_LENGTHS[0]] in self._word_starts:
                words = (
                    lower[start : start + length] for length in _DICTIONARY_WORD_LENGTHS
                )
                covered.update(
                    *(
                        range(start, start + len(word))
                        for word in words
                        if word in self.dictionary
                    )
                )
        return len(covered) / max(len(lower), 1)

    @cached_property
    def _word_starts(self) -> set[str]:
        return {word[: _DICTIONARY_WORD_LENGTHS[0]] for word in self.dictionary}

    def _describe(self, candidate: Candidate) -> list[float]:
        value, cues = candidate.value, candidate.cues()
        transitions = Counter(
            pairwise(_CHAR_TO_CLASS.get(char, len(_CHAR_CLASSES)) for char in value)
        )
        char_frequencies = [count / len(value) for count in Counter(value).values()]
        return [
            len(value),
            -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
            self.dictionary_coverage(value),
            *(
                transitions[pair] / max(len(value) - 1, 1)
                for pair in product(range(len(_CHAR_CLASSES) + 1), repeat=2)
            ),
            *(cue in cues for cue in self.cues),
        ]


@dataclass(frozen=True)
class SecretModel:
    """Classifier for secret candidates. If `forest` is None, every candidate is treated as a secret."""

    features: CandidateFeatures
    forest: Forest | None

    def probabilities(self, candidates: list[Candidate]) -> np.ndarray:
        if self.forest is None or not candidates:
            return np.ones(len(candidates))
        return self.forest.probabilities(self.features.matrix(candidates))


def common_words(documents: DataFrame, size: int = 20_000) -> frozenset[str]:
    """Build a dictionary of the corpus's most frequent words of 4 to 12 ASCII letters."""
    word_pattern = (
        f"^[a-z]{{{_DICTIONARY_WORD_LENGTHS[0]},{_DICTIONARY_WORD_LENGTHS[-1]}}}$"
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], _SLICE_BYTES):
                words = split_words(texts, lower=True)
                counts = np.bincount(words.codes, minlength=len(words.distinct))
                word_counts = pa.record_batch(
                    {"word": words.distinct.cast(pa.binary()), "uses": counts}
                )
                yield word_counts.filter(
                    pc.match_substring_regex(word_counts["word"], word_pattern)
                )

    ship_package(documents.sparkSession)
    partial_counts = documents.select("text").mapInArrow(
        count_words, "word binary, uses long"
    )
    with Checkpointer(documents.sparkSession) as checkpointer:
        total_counts = checkpointer.store(
            partial_counts.groupBy("word").sum("uses").toDF("key", "count")
        )
        return frozenset(word.decode() for word in most_frequent(total_counts, size))


def train_secret_model(
    findings: DataFrame,
    dictionary: Collection[str],
    max_findings: int = 6000,
    max_cues: int = 80,
    num_trees: int = 40,
    max_depth: int = 12,
) -> SecretModel:
    """Train a secret classifier on at most `max_findings` rows of `findings(path, before, value, after, is_secret)`.

    Both classes get an equal sampling quota. Null strings are treated as empty and rows with a null label are
    ignored. With fewer than two classes no forest is trained, and the model treats every candidate as a secret.
    """
    examples = findings.select(
        *(null_to_empty(name).alias(name) for name in Candidate._fields), "is_secret"
    )
    rows = sorted(balanced_sample(examples, "is_secret", max_findings).rows.collect())
    candidates = [Candidate(*row[:-1]) for row in rows]
    labels = np.array([row.is_secret for row in rows])
    cue_counts = Counter(
        cue for candidate in candidates for cue in sorted(candidate.cues())
    )
    features = CandidateFeatures(
        frozenset(dictionary), tuple(cue for cue, _ in cue_counts.most_common(max_cues))
    )
    forest = (
        fit_forest(features.matrix(candidates), labels, num_trees, max_depth)
        if len(set(labels)) == 2
        else None
    )
    return SecretModel(features, forest)


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: Column | str = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """Scan each full `text` and add `findings`, `n_secrets` and `redacted_text` columns, without a shuffle.

    A finding has a `kind`, a zero-based `start` and a `length` in code points, a `probability`, and a `secret`
    flag. It never includes the matched value. A null text has no findings and stays null; a null
    path is treated as empty.
    """
    spark = documents.sparkSession
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return _scan_batch(texts, paths, broadcast_model.value, min_probability)

    scan_col = unique_column_name(documents, "scan")
    utf8_inputs = [make_valid_utf8(null_to_empty(column)) for column in ("text", path)]
    scanned = documents.withColumn(
        scan_col, arrow_udf(scan, from_arrow_type(_SCAN_RESULT_TYPE))(*utf8_inputs)
    )
    findings = col(scan_col)["findings"]
    output_cols = {
        "findings": findings,
        "n_secrets": F.size(F.filter(findings, lambda finding: finding.secret)),
        "redacted_text": coalesce(col(scan_col)["redacted"], "text"),
    }
    return scanned.withColumns(output_cols).drop(scan_col)


def find_candidate_spans(text: str) -> list[tuple[int, int, str]]:
    """Return sorted (start, end, kind) candidate spans. On overlap, the more specific pattern takes precedence."""
    spans, covered = [], bytearray(len(text))
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if not any(covered[start:end]) and (
                kind != "random_text" or re.search(_MIXED_ALNUM_PATTERN, match[1])
            ):
                covered[start:end] = b"\1" * (end - start)
                spans.append((start, end, kind))
    return sorted(spans)


def _scan_batch(
    texts: pa.Array, paths: pa.Array, model: SecretModel, min_probability: float
) -> pa.StructArray:
    """Find and redact secrets in a batch. An Arrow regex prefilter avoids converting most texts to Python objects."""
    spans_by_row, candidates = {}, []
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        path = paths[row].as_py()
        spans_by_row[row] = find_candidate_spans(text)
        for start, end, _ in spans_by_row[row]:
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            candidates.append(Candidate(path, before, text[start:end], after))

    probabilities = iter(model.probabilities(candidates).tolist())
    results = [([], None)] * len(texts)
    for row, spans in spans_by_row.items():
        findings = [
            (kind, start, end - start, probability, probability >= min_probability)
            for (start, end, kind), probability in zip(spans, probabilities)
        ]
        secret_spans = [
            (start, start + length)
            for _, start, length, _, is_secret in findings
            if is_secret
        ]
        results[row] = (
            findings,
            _redact(texts[row].as_py(), secret_spans) if secret_spans else None,
        )
    return pa.array(results, _SCAN_RESULT_TYPE)


def _redact(text: str, spans: list[tuple[int, int]]) -> str:
    starts, ends = zip(*spans)
    return REDACTION.join(
        text[begin:stop] for begin, stop in zip((0, *ends), (*starts, len(text)))
    )
