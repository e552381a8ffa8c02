"""Tests that packing preserves all tokens, respects capacity and uses a near-minimal number of sequences."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from starlot.llm.bin_packing import pack, plan_configurations, round_up_sizes
from starlot.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from starlot.llm.queries import (
    PACKING_TOKENIZER,
    packed_sequences,
    build_sequence_layout,
)
from starlot.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import sort_records, rows

PIECE_COLUMNS = "doc_id", "piece", "start", "length", "ids_crc32"


def expected_pieces(records: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    chunks = []
    for doc_id, text, *_ in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            chunks.append((doc_id, chunk_index, start, len(chunk), crc32(chunk)))
    return sort_records(chunks)


def count_valid_sequences(packed_df, capacity: int = 2048) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for placements in sequences.values():
        *offsets, total_length = accumulate(
            (length for _, length in placements), initial=0
        )
        assert [offset for offset, _ in placements] == offsets
        assert total_length <= capacity
    return len(sequences)


def test_sequence_count_is_near_lower_bound(spark, typical_dir):
    packed_df = packed_sequences(spark, typical_dir)
    expected = expected_pieces(stored_rows(typical_dir, "documents", "doc_id", "text"))
    assert rows(packed_df, *PIECE_COLUMNS) == expected
    assert (
        count_valid_sequences(packed_df)
        <= ceil(sum(chunk[3] for chunk in expected) / 2048) + 3
    )


def test_packs_all_edge_case_rows(spark):
    packed_df = build_sequence_layout(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert rows(packed_df, *PIECE_COLUMNS) == expected_pieces(make_edge_case_rows())
    assert count_valid_sequences(packed_df) > 0


def test_empty_input_returns_no_sequences(spark):
    assert rows(build_sequence_layout(documents(spark, []))) == []


def test_shards_of_identical_rows_get_distinct_sequence_ids(spark):
    chunks_df = spark.range(900).selectExpr(
        "7 AS doc_id", "30 AS length", "'old' AS offset"
    )
    assert (
        300
        <= count_valid_sequences(pack_chunks(chunks_df, 100, shard_pieces=300), 100)
        <= 302
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(spark.sql("VALUES (5), (11), (NULL) AS pieces(length)"), 10)


def test_assembled_sequences_contain_chunks_at_assigned_offsets(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "d e f g h"), (3, "i"), (4, None)])
    packed_df = pack_chunks(
        chunk_documents(docs_df, tokenizer_path(PACKING_TOKENIZER), capacity=4), 4
    )
    assert rows(packed_df, "doc_id", "piece", "length") == [
        (1, 0, 4),
        (2, 0, 4),
        (2, 1, 2),
        (3, 0, 2),
        (4, 0, 1),
    ]
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == 4
    for chunk in packed_df.collect():
        assert chunk.offset in sequences[chunk.sequence_id].offsets
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length]
            == chunk.ids
        )


def test_linear_grouping_rounds_sizes_up_to_group_maximum():
    sizes, counts = round_up_sizes(np.array([90, 80, 70, 60, 60, 60, 60, 55]), 4)
    assert (sizes.tolist(), counts.tolist()) == ([60, 70, 90], [4, 2, 2])


def test_configurations_beat_best_fit_on_its_worst_case():
    sizes = np.array([23, 26, 27, 51])
    counts = np.array([120, 60, 60, 60])
    plan = [entry for entry in plan_configurations(sizes, counts, 100) if entry[1]]
    assert plan == [([51, 26, 23], 60), ([27, 27, 23, 23], 30)]
    lengths = np.repeat(sizes, counts)
    assert len(set(pack(lengths, 100, 5, small_share=0.2))) == 90
    assert len(set(pack(lengths, 100, 5, small_share=1.0))) == 110


@pytest.mark.parametrize("longest", [3, 40, 100])
def test_no_bin_exceeds_capacity(longest):
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(0, longest + 1, 1 + 25 * seed)
        assert np.bincount(pack(lengths, 100, 8, 0.25), lengths).max() <= 100
