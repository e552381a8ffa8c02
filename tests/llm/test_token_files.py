"""Tests that token files round-trip losslessly and use an optimal length-limited Huffman code."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starlot.llm.arrays import lengths_to_offsets
from starlot.llm.huffman import MAX_CODE_BITS, CanonicalCode, block_sizes, code_lengths
from starlot.llm.queries import STORAGE_TOKENIZER, stored_token_ids
from starlot.llm.shared_files import open_file
from starlot.llm.token_files import read_token_files, write_token_files
from starlot.llm.token_format import TokenFile
from starlot.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import sort_records, rows


def encode_with_reference_tokenizer(texts) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(tokenizer_path(STORAGE_TOKENIZER))
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for text in texts
    ]


def test_corpus_round_trips_in_order_with_compression_and_random_access(
    spark, typical_dir, output_dir
):
    doc_ids, texts = zip(
        *sorted(stored_rows(typical_dir, "documents", "doc_id", "text"))
    )
    ids = encode_with_reference_tokenizer(texts)
    offsets = lengths_to_offsets(list(map(len, ids))).tolist()
    expected = list(zip(doc_ids, offsets, map(len, ids), map(crc32, ids)))
    assert rows(stored_token_ids(spark, typical_dir, output_dir)) == expected

    files = sorted(Path(output_dir).glob("*.tokens"))
    token_stream = np.concatenate(ids)
    assert len(files) > 1
    assert sum(file.stat().st_size for file in files) < 1.5 * len(token_stream)
    with open_file(str(files[0])) as file:
        token_file = TokenFile(file)
        end = int(token_file.document_starts[-1])
        for start, stop in [
            (0, 0),
            (0, 1),
            (255, 257),
            (256, 512),
            (12_345, 23_456),
            (end - 1, end),
            (end, end),
        ]:
            assert (
                token_file.tokens(start, stop).tolist()
                == token_stream[start:stop].tolist()
            )
        with pytest.raises(IndexError):
            token_file.tokens(0, end + 1)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(files[0].read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        stored_token_ids(spark, typical_dir, output_dir)


@pytest.mark.parametrize(
    "records",
    [make_edge_case_rows(), [(None, None)], []],
    ids=["odd", "one id", "none"],
)
def test_edge_case_rows_round_trip(spark, output_dir, records):
    docs = with_conflicting_columns(documents(spark, records))
    write_token_files(
        docs, tokenizer_path(STORAGE_TOKENIZER), output_dir, block_tokens=16
    )
    actual = rows(
        read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
    )
    expected = sort_records(
        (row[0], ids.tobytes())
        for row, ids in zip(
            records, encode_with_reference_tokenizer(row[1] for row in records)
        )
    )
    assert sort_records(row[2:] for row in actual) == expected
    assert [row[2] for row in actual] == [row[0] for row in expected]
    assert [row[0] for row in actual] == lengths_to_offsets([row[1] for row in actual])[
        :-1
    ].tolist()


def test_huffman_code_uses_global_counts_without_extra_pass(
    spark, output_dir, monkeypatch
):
    texts = [f"lot {number} " * number for number in range(40)]
    docs = documents(spark, enumerate(texts)).repartition(3)
    calls = []
    map_in_arrow = type(docs).mapInArrow

    def spy_map_in_arrow(*args):
        calls.append(args)
        return map_in_arrow(*args)

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    write_token_files(docs, tokenizer_path(STORAGE_TOKENIZER), output_dir)
    assert len(calls) == 3
    lengths = code_lengths(
        np.bincount(np.concatenate(encode_with_reference_tokenizer(texts))), 18
    )
    assert {
        lengths.tobytes() in file.read_bytes()
        for file in Path(output_dir).glob("*.tokens")
    } == {True}


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([1, 50, 2, 21, 4, 9])
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    min_total_bits = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = code_lengths(np.append(counts, 0), max_bits)
    assert lengths[-1] == 0 and lengths.max() <= max_bits
    assert (lengths[:-1] @ counts, (0.5 ** lengths[:-1]).sum()) == (min_total_bits, 1)


def test_code_lengths_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="5 different"):
        code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical_and_documents_are_byte_aligned():
    code = CanonicalCode(np.array([2, 1, 0, 3, 3], np.uint8))
    encoded, bit_offsets = code.encode(np.array([1, 0, 3, 4, 0]), np.array([0, 4, 5]))
    assert encoded.tolist() == [0b0_10_110_11, 0b1_0000000, 0b10_000000]
    assert bit_offsets.tolist() == [0, 1, 3, 6, 16, 24]


def test_max_length_codes_round_trip_at_every_bit_alignment():
    code = CanonicalCode(code_lengths(2 ** np.arange(40), MAX_CODE_BITS))
    assert code.lengths.max() == MAX_CODE_BITS
    n_tokens = np.arange(1, 60)
    ids = np.random.default_rng(0).integers(40, size=n_tokens.sum())
    encoded, bit_offsets = code.encode(ids, lengths_to_offsets(n_tokens))
    _, sizes = block_sizes(n_tokens, 7)
    assert (
        code.decode(
            encoded.tobytes(), bit_offsets[lengths_to_offsets(sizes)[:-1]], sizes
        ).tolist()
        == ids.tolist()
    )
