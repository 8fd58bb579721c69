"""Tokenization of documents into pieces that fit in a training sequence."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode_outer
from tokenizers import Tokenizer

from evenkeel.llm.batches import lengths_to_offsets, split_words, make_text_udf

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The pre-tokenization pattern of word-level BPE vocabularies. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_PRE_TOKENIZERS = [
    _WORD_SPLIT,
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]
_WORD_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

_SLICE_BYTES = 1 << 22
_REMEMBERED_WORDS = 900_000
_WORDS_PER_CALL = 200


def tokenize_to_pieces(
    documents: DataFrame, tokenizer_file: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it into pieces of `capacity` tokens plus any remainder.

    Returns `doc_id`, a zero-based `piece` index, `start` and `length` in tokens, and `ids` as `ID_TYPE` bytes.
    A null or empty text yields only `end_id`. Rows are processed independently, regardless of `doc_id`.
    The tokenizer file is read once, on the driver.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    end_token = np.array([end_id], ID_TYPE).tobytes()
    piece_bytes = capacity * ID_TYPE.itemsize

    def encode_pieces(texts: pa.Array) -> pa.Array:
        encoded = (
            ids + end_token for ids in _get_encoder(definition.value).encode(texts)
        )
        pieces = [
            [
                ids[start : start + piece_bytes]
                for start in range(0, len(ids), piece_bytes)
            ]
            for ids in encoded
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces = make_text_udf(spark, encode_pieces, "array<binary>", _SLICE_BYTES)("text")
    return documents.select(
        "doc_id", posexplode_outer(pieces).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when words can be tokenized independently."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_cache(json.loads(definition))
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in _decode_texts(texts)
            )
            return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
        words = split_words(texts)
        ids = self._look_up(words.distinct).take(words.codes)
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(ids) + 1)[words.offsets].tolist()
        return [data[start:stop].to_pybytes() for start, stop in pairwise(bounds)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word, encoding and caching any misses.

        A full cache keeps its older half, because frequent words tend to appear first.
        """
        if len(self._words) > _REMEMBERED_WORDS:
            self._words, self._ids = (
                cached[: _REMEMBERED_WORDS // 2] for cached in (self._words, self._ids)
            )
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))
        batches = (
            cache_misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(cache_misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, cache_misses])
        return self._ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            _decode_texts(words), is_pretokenized=True, add_special_tokens=False
        )
        byte_lengths = (
            np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
            * ID_TYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(byte_lengths)),
            pa.py_buffer(np.array(encoding.ids, ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return CachingEncoder(definition)


def _supports_word_cache(definition: dict) -> bool:
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_pre_tokenizer, *other_pre_tokenizers = pre_tokenizer.get("pretokenizers") or [
        pre_tokenizer
    ]
    return (
        first_pre_tokenizer in _WHITESPACE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in other_pre_tokenizers)
        and all(step in _WORD_SAFE_NORMALIZERS for step in normalizers)
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
    )
