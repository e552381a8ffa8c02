"""Tests that encoding with the fragment cache produces the same token IDs as the reference tokenizer."""

from __future__ import annotations

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starlot.llm import tokens
from starlot.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from starlot.llm.tokens import TextEncoder, tokenizer_path
from tests.llm.corpus import make_edge_case_rows

TEXT_FRAGMENTS = [
    *"aZ9 .,'/_-\n\t\r\x00\x1c\x1f\x7féÉßÿ×÷Σİ中\U0001f697\u0301\u0338\u00a0\u0085\u1680\u2003\u2028\u200b\u3000=<",
    *["'s", "'ll", "  ", "\n\n", " word", "Wörter", "<|endoftext|>", "<|startoftext|>"],
]


def assert_matches_reference_tokenizer(
    tokenizer_json: str, texts: list[str | None]
) -> None:
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json)
    reference.encode_special_tokens = True
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    for _ in range(2):
        ids, offsets = encoder.encode(
            pa.array(["cut off", *texts], pa.string())[1:], end_id=7
        )
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_encoder_matches_reference_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_FRAGMENTS", 5000)
    latin1_texts = [
        f"{chr(code_point)}a x{chr(code_point)}" for code_point in range(0x100)
    ]
    texts = [
        *generate_random_texts(20_000),
        *latin1_texts,
        *(row[1] for row in make_edge_case_rows()),
    ]
    assert_matches_reference_tokenizer(Path(tokenizer_path(name)).read_text(), texts)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(Path(tokenizer_path(STORAGE_TOKENIZER)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(
        json.dumps(tokenizer_config), generate_random_texts(300)
    )


def test_null_and_empty_texts_encode_to_end_id_only():
    assert_matches_reference_tokenizer(
        Path(tokenizer_path(STORAGE_TOKENIZER)).read_text(), [None, ""]
    )
