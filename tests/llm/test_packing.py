"""Tests for tokenization, document splitting and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import edge_case_documents, read_rows, table
from tillwright.errors import InputError
from tillwright.llm import queries
from tillwright.llm.best_fit import plan_best_fit
from tillwright.llm.packing import assemble_sequences, tokenize_and_split, pack_best_fit
from tillwright.llm.tokens import (
    DEFAULT_TOKENIZER,
    TokenEncoder,
    load_encoder,
    token_count,
)

FRAGMENTS = [
    *"aZ9 .,'\n\t\r\x1c\x85\xa0é×÷ß—\u2003\u3000日",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def naive_best_fit(lengths, capacity):
    """Return the sorted bin fill levels produced by naive best-fit decreasing packing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def validate_bin_fills(placements):
    fills = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = TokenEncoder(read_tokenizer_definition(name))

    @settings(deadline=None, max_examples=300)
    @example(["ends in space \n\n", "next"])
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
        )
    )
    def assert_token_ids_match(texts):
        encoded = encoder.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        expected = [
            ids_to_bytes(encoding.ids)
            for encoding in tokenizer.encode_batch(texts, False, False)
        ]
        assert [
            token_ids.as_py() for chunk in encoded for token_ids in chunk
        ] == expected

    assert_token_ids_match()


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_packing_plan_matches_naive_best_fit(case):
    capacity, lengths = case
    placements = [
        (run.first_bin + bin_index, run.first_offset + slot * run.length, run.length)
        for run in plan_best_fit(Counter(lengths), capacity)
        for bin_index in range(run.items // run.per_bin)
        for slot in range(run.per_bin)
    ]
    assert validate_bin_fills(placements) == naive_best_fit(lengths, capacity)


def test_packing_plan_stays_compact_for_a_trillion_pieces():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 2 * 10**9, 1024).tolist(), 1)
    )
    runs = list(plan_best_fit(counts, 1024))
    assert sum(run.items for run in runs) == sum(counts.values()) and len(runs) < 10_000


def test_packing_query_matches_reference_tokenizer_and_best_fit(
    spark, sample_dir, ids_of
):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = [*ids_of(text), 2]
        boundaries = [
            0,
            *range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024),
        ]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(ids_to_bytes(token_ids[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))
    result_df = queries.best_fit_packing(spark, sample_dir)
    assert (
        result_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert [dtype for name, dtype in result_df.dtypes if name != "piece"] == [
        "bigint"
    ] * 6
    actual = result_df.collect()
    assert_same_rows([row[:5] for row in actual], expected)
    fills = validate_bin_fills(
        (row.sequence_id, row.offset, row["length"]) for row in actual
    )
    assert fills == naive_best_fit([row[3] for row in expected], 1024)


def test_edge_case_documents_round_trip_through_packing(spark, odd_docs, ids_of):
    encoder = load_encoder(spark)
    packed_df = pack_best_fit(tokenize_and_split(odd_docs, encoder, 700), 700)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 700 * 4
    pieces_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        pieces_by_doc[row.doc_id].append(
            sequences[row.sequence_id][4 * row.offset :][: 4 * row["length"]]
        )
    for doc_id, pieces in pieces_by_doc.items():
        expected = [
            ids_to_bytes([*ids_of(text), 2])
            for source_id, text in edge_case_documents()
            if source_id == doc_id
        ]
        assert sorted(expected) == (
            sorted(pieces) if len(expected) > 1 else [b"".join(pieces)]
        )
    expected_counts = [
        (doc_id, len(ids_of(text))) for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(
        odd_docs.select("doc_id", token_count("text", encoder)), expected_counts
    )
    assert pieces_by_doc.keys() == dict(expected_counts).keys()


def test_packing_preserves_extra_columns(spark):
    pieces_df = table(
        spark, [(3, 9, 9, 9)] * 7, "length int, rank int, slice int, offset int"
    )
    actual = pack_best_fit(pieces_df, 10).collect()
    assert {(row["rank"], row["slice"]) for row in actual} == {(9, 9)}
    assert validate_bin_fills((row.sequence_id, row.offset, 3) for row in actual) == [
        3,
        9,
        9,
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert not queries.packing_layout(no_docs).collect()


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(InputError, match="2 pieces"):
        pack_best_fit(table(spark, [(11,), (None,), (5,)], "length int"), 10)
