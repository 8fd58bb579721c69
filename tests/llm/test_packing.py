import os
import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenkeel.errors import InvalidParameter
from evenkeel.llm import tokens
from evenkeel.llm.packing import (
    assemble_sequences,
    best_fit,
    bin_count_lower_bound,
    pack_pieces,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df

PIECES_SCHEMA = "name int, length int"


def tokenizer_file(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    edge_case_text = "It's \u0301e ΟΔΟΣ  İ\u00a0x\x1c12\t<|endoftext|>!\r\n\U0001f600 "
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, edge_case_text),
        (4, edge_case_text),
        (None, "a " * 63),
        (6, "a " * 64),
    ]
    rows.append((7, prose(random.Random(1), 20_000)))
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = ((start, ids[start : start + 64]) for start in range(0, len(ids), 64))
        expected += [
            (doc_id, start // 64, start, len(piece), as_bytes(piece))
            for start, piece in pieces
        ]
    documents_df = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "piece", "ids"
    )
    assert_same_rows(
        tokens.tokenize_to_pieces(
            documents_df, tokenizer_file(name), capacity=64, end_id=1
        ),
        expected,
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    encoder = tokens.CachingEncoder(tokenizer_file().read_text())
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    for text in (prose(random.Random(seed), 500) for seed in range(4)):
        expected = as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        assert encoder.encode(pa.array([text.encode()], pa.large_binary())) == [
            expected
        ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=7)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(sorted(case[1], reverse=True), int)
    optimum = optimal_bin_count(lengths.tolist(), capacity)
    assert (
        -(-lengths.sum() // capacity)
        <= bin_count_lower_bound(lengths, capacity)
        <= optimum
    )
    assert optimum <= len(set(best_fit(lengths, capacity)[0]))


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([70] * 4 + [35] * 4), 100) == 6


def test_best_fit_selects_fullest_bin():
    bins, offsets = best_fit(np.array([7, 5, 4, 1]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 5, 9])


def test_exchanges_between_partitions_not_proven_optimal_reduce_sequence_count(spark):
    rng = random.Random(5)
    rows = [(piece_id, rng.randint(20, 70)) for piece_id in range(600)]
    sequence_counts = []
    for exchanges in (0, 3):
        packed_rows = pack_pieces(
            create_df(spark, PIECES_SCHEMA, rows),
            100,
            partition_size=30,
            exchanges=exchanges,
        ).collect()
        assert_same_rows([(row.name, row.length) for row in packed_rows], rows)
        sequence_counts.append(validate_and_count_sequences(packed_rows, 100))
    assert sequence_counts[1] < sequence_counts[0]


def test_handles_duplicate_rows_ties_and_column_name_collisions(spark):
    pieces_df = with_extra_columns(
        create_df(spark, PIECES_SCHEMA, [(None, 5)] * 4 + [(1, 10)]),
        "item",
        "offset",
        "part",
        "room",
    )
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert len(packed_rows) == 5 and validate_and_count_sequences(packed_rows, 10) == 3
    assert {(row.item, row.part, row.room, row.gap) for row in packed_rows} == {
        ("mine", "mine", "mine", 0)
    }


def test_empty_input_produces_no_sequences(spark):
    assert pack_pieces(
        tokens.tokenize_to_pieces(
            create_documents_df(spark, []), tokenizer_file(), 8, 1
        ),
        8,
    ).isEmpty()


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(InvalidParameter, match="3 pieces"):
        pack_pieces(
            create_df(spark, PIECES_SCHEMA, [(1, 11), (2, None), (3, 0), (4, 10)]), 10
        )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    documents_df = create_documents_df(
        spark, [prose(random.Random(seed), seed + 1) for seed in range(12)]
    )
    packed_df = pack_pieces(
        tokens.tokenize_to_pieces(documents_df, tokenizer_file(), 16, 1), 16
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
