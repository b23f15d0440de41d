"""Tests for sequence packing: lossless round trips and sum-of-squares bin packing."""

import os
import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm import queries
from reelmill.llm.packing import assemble, encoder, pack, sequences
from reelmill.llm.packing.sum_of_squares import choose_fill_level, place
from reelmill.sources.tables import create_literal_df
from tests.comparison import physical_plan, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, prose, read_texts


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_documents_round_trip_through_packed_sequences(spark, corpus_with):
    data_dir = corpus_with()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    packed = queries.pack_training_sequences(queries.read_documents(spark, data_dir))
    rows = assemble(packed).collect()
    windows = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")[: row.n_tokens] for row in rows
    }
    pieces = sorted(queries.packed_pieces(spark, data_dir).collect())
    reconstructed = {}
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        ids = reconstructed.setdefault(doc_id, [])
        for piece in doc_pieces:
            stored_ids = windows[piece.sequence_id][
                piece.offset : piece.offset + piece.length
            ]
            assert (piece.start, piece.ids_crc32) == (len(ids), zlib.crc32(stored_ids))
            ids += stored_ids.tolist()
        assert piece.doc_tokens == len(ids)
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in read_texts(data_dir).items()
    }
    n_tokens = sum(map(len, reconstructed.values()))
    assert (
        sum(map(len, windows.values())) == n_tokens > 0.99 * 4096 * (len(windows) - 1)
    )
    assert max(map(len, windows.values())) == 4096
    assert "Exchange" not in physical_plan(packed)


def test_sequence_ids_are_unique_across_tasks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SHARD_TOKENS", 1_000)
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        *((seed, prose(seed)) for seed in range(2, 40)),
    ]
    packed = pack(
        make_documents_df(spark, rows).repartition(3),
        tokenizer_file(),
        end_id=9,
        capacity=100,
    )
    pieces = packed.orderBy("sequence_id", "offset").collect()
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        fill_level = 0
        for piece in sequence_pieces:
            assert piece.offset == fill_level
            fill_level += piece.length
        assert fill_level <= 100
    eos_only_counts = Counter((p.doc_id, p.ids) for p in pieces if p.doc_tokens == 1)
    assert eos_only_counts == {(None, b"\x09\0\0\0"): 1, (1, b"\x09\0\0\0"): 2}


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    token, pad = b"\1\0\0\0", b"\7\0\0\0"
    rows = [(0, 0, 3, token * 3), (1, 0, 4, token * 4)]
    pieces = create_literal_df(
        spark, "sequence_id long, offset long, length long, ids binary", rows
    )
    expected = [(0, 3, token * 3 + pad * 5), (1, 4, token * 4)]
    assert collect_sorted_rows(assemble(pieces, capacity=8, pad_id=7)) == expected


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(encoder, "CACHE_BYTES", 2_000)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    caching_encoder = encoder.Encoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8")
    )
    short_texts = [
        text for text in EDGE_CASE_TEXTS if text is not None and len(text) < 1_000
    ]

    @settings(max_examples=150, deadline=None, derandomize=True)
    @given(
        st.lists(
            st.text() | st.text("aB' s\t\n.1́Σ") | st.sampled_from(short_texts),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in caching_encoder.encode(pa.array(texts))
        ] == expected

    assert_token_ids_match()


@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
def test_chosen_fill_level_minimizes_sum_of_squares(open_bin_counts, size):
    counts = np.array([0, *open_bin_counts, 0])

    def compute_sum_of_squares(level):
        updated_counts = counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + size] += 1
        return (updated_counts[1:-1] ** 2).sum()

    feasible_levels = [
        level for level in range(11 - size) if level == 0 or counts[level]
    ]
    assert choose_fill_level(counts, size) == min(
        reversed(feasible_levels), key=compute_sum_of_squares
    )


@pytest.mark.parametrize("longest", [2_049, 6_000])
def test_utilization_is_high_when_documents_exceed_half_capacity(longest):
    rng = Random(0)
    lengths = [rng.randint(2_049, longest) for _ in range(1_500)]
    n_windows = len({piece.window for piece in place(lengths, 4096, min_gap=16)})
    assert sum(lengths) > 0.995 * 4096 * n_windows
