"""Tests that the encoder's cache does not affect its token output."""

from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tachoflow.llm import encoders
from tachoflow.llm.encoders import JsonEncoder, resolve_tokenizer_path
from tachoflow.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from tests.llm.samples import EDGE_CASE_DOCS, generate_text


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@pytest.mark.parametrize("room", [0, 300])
def test_tokens_match_reference_before_and_after_cache_is_full(monkeypatch, name, room):
    monkeypatch.setattr(encoders, "REMEMBERED_WORDS", room)
    monkeypatch.setattr(encoders, "REMEMBERED_CHUNKS", 2)
    tokenizer_json = resolve_tokenizer_path(name).read_bytes()
    encoder = JsonEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_buffer(tokenizer_json)
    edge_cases = [text or "" for _, text in EDGE_CASE_DOCS[:8]]
    for texts in [
        [""],
        edge_cases,
        *[[generate_text(seed, 80), "y" * 100] for seed in range(12)],
        edge_cases,
        ["", ""],
    ]:
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected
    assert len(encoder._remembered) == room
