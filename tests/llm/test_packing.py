import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundlens.llm import queries
from fundlens.llm.packing import (
    PackingConfig,
    assemble_sequences,
    balance_steps,
    pack_into_tiers,
    pack_documents,
)
from tests.llm import corpus
from tests.llm.corpus import documents, grouped, generate_text

LENGTHS = np.random.default_rng(0).lognormal(6.4, 1, 4000).astype(int).tolist()


@given(st.lists(st.integers(1, 100), max_size=40))
def test_each_token_is_packed_once_and_only_last_sequence_needs_padding(lengths):
    sequences = pack_into_tiers(lengths, (8, 16, 32))
    packed_positions = [
        (piece.document, piece.start + offset)
        for sequence in sequences
        for piece in sequence.pieces
        for offset in range(piece.length)
    ]
    assert sorted(packed_positions) == [
        (n, pos) for n, length in enumerate(lengths) for pos in range(length)
    ]
    padding = [
        sequence.window - sum(piece.length for piece in sequence.pieces)
        for sequence in sequences
    ]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_documents_use_shortest_tier_and_are_rarely_split():
    sequences = pack_into_tiers(LENGTHS, PackingConfig().windows)
    assert {sequence.window for sequence in sequences} == {512, 1024, 2048, 4096}
    long_sequences = (sequence for sequence in sequences[:-1] if sequence.window > 512)
    assert all(
        2 * sequence.pieces[0].length > sequence.window for sequence in long_sequences
    )
    min_pieces = sum(-(-length // 4096) for length in LENGTHS)
    assert sum(len(sequence.pieces) for sequence in sequences) < 1.25 * min_pieces


def test_steps_balance_tokens_and_cost_across_ranks():
    sequences = pack_into_tiers(LENGTHS, PackingConfig().windows)
    steps = list(balance_steps(sequences, PackingConfig()))
    assert sum(map(len, steps)) == len(sequences)
    partial_steps, critical_path_cost = 0, 0
    for step in steps:
        assert len({sequence.window for _, sequence in step}) == 1
        token_counts, costs = np.zeros(8), np.zeros(8)
        for rank, sequence in step:
            token_counts[rank] += sequence.window
            costs[rank] += sequence.cost
        partial_steps += (token_counts != 4096).any()
        critical_path_cost += costs.max()
    assert partial_steps <= 4 and 8 * critical_path_cost < 1.05 * sum(
        seq.cost for seq in sequences
    )


def test_query_token_ids_match_reference_tokenizer(spark, small_dir, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    result_df = queries.packed_pieces(spark, small_dir)
    assert "Exchange" not in corpus.get_executed_plan(result_df)
    pieces = result_df.collect()
    by_document = grouped(pieces, "doc_id", "start")
    for key, text in corpus.read_stored_rows(small_dir, "documents", "doc_id", "text"):
        ids, piece_rows = [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ], by_document.pop(key)
        ends = accumulate(row.length for row in piece_rows)
        assert [0, *ends] == [*(row.start for row in piece_rows), len(ids)]
        for row in piece_rows:
            content = struct.pack(
                f"<{row.length}I", *ids[row.start : row.start + row.length]
            )
            assert (row.ids_crc32, row.doc_tokens) == (zlib.crc32(content), len(ids))
    padding = 0
    for piece_rows in grouped(pieces, "sequence_id", "offset").values():
        *offsets, size = [0, *accumulate(row.length for row in piece_rows)]
        assert (
            offsets == [row.offset for row in piece_rows]
            and size <= piece_rows[0].window <= 4096
        )
        padding += piece_rows[0].window - size
    assert not by_document and padding < 512


def test_assembled_sequences_contain_all_tokens_of_edge_case_rows(
    spark, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(0, 5000)),
    ]
    rows += [(key, generate_text(key, key % 9)) for key in range(5, 60)]
    config = PackingConfig(windows=(16, 64), ranks=2, pool_tokens=200)
    pieces_df = pack_documents(documents(spark, rows), tokenizer_path, 2, config)
    sequences = assemble_sequences(pieces_df, padding_id=-1).collect()
    assert all(len(row.ids) == row.window for row in sequences)
    token_counts = Counter(
        token for row in sequences for token in row.ids[: sum(row.piece_lengths)]
    )
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    )
    assert token_counts == Counter(token for ids in encoded for token in [*ids, 2])


def test_empty_table(spark, tokenizer_path):
    assert pack_documents(documents(spark, []), tokenizer_path, 2).count() == 0
