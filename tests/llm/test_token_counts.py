"""Test token counts and IDs against the reference tokenizer libraries run on unchunked text."""

import json
import random
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tachoflow.llm import token_counts
from tachoflow.llm.encoders import JsonEncoder, resolve_tokenizer_path
from tachoflow.llm.jobs import token_counts as token_counts_job
from tachoflow.llm.token_counts import count_tokens
from tests.compare import assert_rows_equal
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　᠎",
    *"aZ9é漢😀İΣ̣́Å.,'!/。",
    *[
        "  ",
        " ",
        " the",
        "ing",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|end",
        "\n\n",
        "aaaaaaaaaaaaaaa",
    ],
]


def generate_edge_case_texts(count: int, fragment_limit: int) -> list[str]:
    rng = random.Random(4)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def reference_token_counts(path, docs):
    if path.suffix == ".model":
        encode = SentencePieceProcessor(model_file=str(path)).encode
    else:
        encode = Tokenizer.from_file(str(path)).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in docs
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_cached_word_encoding_matches_reference_ids_and_offsets(name):
    texts = generate_edge_case_texts(5000, 25)
    path = resolve_tokenizer_path(name)
    expected = Tokenizer.from_file(str(path)).encode_batch(texts)
    encoder = JsonEncoder(path.read_bytes())
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
            encoding.ids for encoding in expected
        ]
    offsets = [
        list(map(tuple, pairs.tolist())) for pairs in encoder.offsets(pa.array(texts))
    ]
    assert offsets == [encoding.offsets for encoding in expected]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
def test_counts_with_small_chunks_match_unchunked_counts(spark, name):
    docs = [*enumerate(generate_edge_case_texts(300, 150), 100), *EDGE_CASE_DOCS[:-2]]
    path = resolve_tokenizer_path(name)
    counts = count_tokens(
        documents(spark, docs), path, chunk_bytes=23, overlap_bytes=21
    )
    assert_rows_equal(counts, reference_token_counts(path, docs))


def test_counts_tokens_for_every_edge_case_row(spark):
    docs = [*EDGE_CASE_DOCS, EDGE_CASE_DOCS[-1], (None, generate_text(5, 9000))]
    path = resolve_tokenizer_path(BYTE_BPE)
    assert_rows_equal(
        count_tokens(documents(spark, docs), path), reference_token_counts(path, docs)
    )
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_overlap_grows_only_for_chunk_before_long_word(spark, monkeypatch):
    calls = []
    encode_chunks = token_counts._encode_chunks

    def encode_chunks_spy(texts, encoder, chunk_bytes, overlap):
        calls.append((overlap, len(texts.first()["starts"])))
        return encode_chunks(texts, encoder, chunk_bytes, overlap)

    monkeypatch.setattr(token_counts, "_encode_chunks", encode_chunks_spy)
    docs = [(1, "word " * 590 + "z" * 500 + " word" * 400)]
    path = resolve_tokenizer_path(BYTE_BPE)
    assert_rows_equal(
        count_tokens(documents(spark, docs), path, 1000, 100),
        reference_token_counts(path, docs),
    )
    assert calls == [(100, 6), (800, 1)]


def test_unknown_tokenizer_type_disables_chunking(spark, tmp_path):
    config = json.loads(resolve_tokenizer_path(BYTE_BPE).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    path = tmp_path / "unsplit.json"
    path.write_text(json.dumps(config))
    docs = list(enumerate(generate_edge_case_texts(20, 80)))
    assert_rows_equal(
        count_tokens(documents(spark, docs), path, 64, 64),
        reference_token_counts(path, docs),
    )


def test_job_counts_tokens_in_sample_documents(spark, data_root):
    sample_docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    expected = reference_token_counts(
        resolve_tokenizer_path(BYTE_BPE),
        zip(sample_docs["doc_id"], sample_docs["text"], strict=True),
    )
    assert_rows_equal(
        token_counts_job(spark, str(data_root / "sf0.001")),
        [(*row, row[2] > 512) for row in expected],
    )
