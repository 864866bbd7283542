"""Executor-side tokenizers, and detection of the points where text can be split without changing its tokens.

A split point is stable if no token can span it and the text on one side cannot affect the tokens on the other.
Stability is inferred from the tokenizer file. Unrecognized tokenizer configurations are treated as having no
stable split points, so results stay exact and only the optimization is lost.
"""

import json
import os
import re
import unicodedata
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tachoflow.llm.arrays import (
    SPACE,
    sizes_to_offsets,
    to_binary_array,
    flatten_binary,
    segment_ids,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
# One token of a cached word: its id and its character offsets within the word.
TOKEN_DTYPE = np.dtype([("id", TOKEN_ID_DTYPE), ("offsets", "<i4", 2)])
MAX_FILE_BYTES = 128 << 20

# Matches between non-whitespace and whitespace, or between a letter and punctuation.
SPLIT_CANDIDATE_PATTERN = re.compile(
    r'(?<=\S)(?=[ \t\r\n])|(?<=[^\W\d_])(?=[,.;:!?/+="、。，！？])'
)

# Normalizers that have no effect across a candidate split point, and split patterns that never match across one.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

WORD_DELIMITER_TABLE = bytes(byte in b" \n,." for byte in range(256))
# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0xC2, 0x9A, 0xA0, 0x80, 0x81])

# The word cache is stored as Arrow columns, which use a fraction of the memory of Python objects.
ENCODED_WORDS_SCHEMA = pa.schema(
    {"word": pa.large_binary(), "tokens": pa.large_binary()}
)
REMEMBERED_WORDS = 800_000
REMEMBERED_CHUNKS = 256
MAX_CACHED_WORD_BYTES = 40
WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def distribute_encoder(
    spark: SparkSession, path: str | Path
) -> Callable[[], "Encoder"]:
    """Broadcast a `tokenizers` (.json) or `sentencepiece` (.model) file, so executors need no local copy.

    Returns:
        A function that tasks call to get the encoder. Each worker loads it once and caches it in its copy of
        the broadcast value.
    """
    path = Path(path)
    encoder_classes = {".json": JsonEncoder, ".model": SentencePieceEncoder}
    if path.suffix not in encoder_classes or path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is no .json or .model file of at most {MAX_FILE_BYTES} bytes"
        )
    encoder_cls = encoder_classes[path.suffix]
    broadcast = spark.sparkContext.broadcast({"file": path.read_bytes()})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = encoder_cls(broadcast.value["file"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder(ABC):
    """Encodes text to the underlying library's token ids, without BOS/EOS tokens, truncation or padding."""

    # Characters of context needed on each side of a split point to verify that it is not inside a special token.
    margin = 1

    def __init__(self, content: bytes):
        self._content = content

    @abstractmethod
    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's bounds within it."""

    @abstractmethod
    def offsets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield an array of [start, end) character offsets for each text, with one row per token."""

    @abstractmethod
    def is_stable(self, before: str, after: str) -> bool:
        """Return whether a `SPLIT_CANDIDATE_PATTERN` match between these two characters is a stable split point."""


class SentencePieceEncoder(Encoder):
    """SentencePiece encoder. Pieces are built by merging, so a character pair found in no piece is safe to split."""

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _joined(self) -> set[tuple[str, str]]:
        return {
            pair
            for piece_id in range(len(self._model))
            for pair in pairwise(self._model.id_to_piece(piece_id))
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(self._model.encode(text), TOKEN_ID_DTYPE)
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.concatenate(ids), sizes_to_offsets(
            [len(token_ids) for token_ids in ids]
        )

    def offsets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts.cast(pa.large_string()).to_pylist():
            yield _offsets_to_array(
                self._model.encode(text, return_type="offset_mapping")["offsets"]
            )

    def is_stable(self, before: str, after: str) -> bool:
        return (
            tuple(self._model.normalize(f"{before}{after}a")[-3:-1]) not in self._joined
        )


class JsonEncoder(Encoder):
    """Encoder for a `tokenizers` file. If it splits text into words, frequent words are encoded once and cached."""

    def __init__(self, content: bytes):
        super().__init__(content)
        config = json.loads(content)
        self.margin = 1 + max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self._splits_words = _splits_words(config)
        self._remembered = ENCODED_WORDS_SCHEMA.empty_table()

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        return model

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, bounds = self._words(texts)
        tokens, word_bounds = self._tokens(words)
        return tokens["id"], word_bounds[bounds]

    def offsets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, bounds = self._words(texts)
        tokens, word_bounds = self._tokens(words)
        lengths = (
            pc.utf8_length(words.dictionary.cast(pa.large_string()))
            .take(words.indices)
            .to_numpy()
        )
        for start, end in pairwise(bounds):
            word_starts = sizes_to_offsets(lengths[start:end])[
                segment_ids(word_bounds[start : end + 1])
            ]
            yield tokens["offsets"][
                word_bounds[start] : word_bounds[end]
            ] + word_starts[:, None]

    def is_stable(self, before: str, after: str) -> bool:
        return self._splits_words

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at stable split points, returning the dictionary-encoded words and each text's bounds."""
        data, bounds = flatten_binary(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[bounds] = True
        if self._splits_words:
            is_split_point[_find_word_ends(data)] = True
        split_points = np.flatnonzero(is_split_point)
        return to_binary_array(data, split_points).dictionary_encode(), np.searchsorted(
            split_points, bounds
        )

    def _tokens(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of tokens and each word's bounds within it."""
        data, bounds = flatten_binary(
            self._packed_tokens(words.dictionary).take(words.indices)
        )
        return data.view(TOKEN_DTYPE), bounds // TOKEN_DTYPE.itemsize

    def _packed_tokens(self, words: pa.Array) -> pa.Array:
        """Return packed tokens for `words`, which must be distinct. Short words are cached until the cache is full."""
        cache_hits = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_entries = pa.table(
            [cache_misses, self._encode_words(cache_misses)],
            schema=ENCODED_WORDS_SCHEMA,
        )
        cacheable_idx = np.flatnonzero(
            pc.binary_length(cache_misses).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        if len(insert_idx := cacheable_idx[: REMEMBERED_WORDS - len(self._remembered)]):
            self._remembered = pa.concat_tables(
                [self._remembered, new_entries.take(insert_idx)]
            )
            if self._remembered["word"].num_chunks > REMEMBERED_CHUNKS:
                self._remembered = self._remembered.combine_chunks()
        entries = pa.concat_tables([cache_hits, new_entries])
        return (
            entries["tokens"].combine_chunks().take(pc.index_in(words, entries["word"]))
        )

    def _encode_words(self, words: pa.Array) -> list[bytes]:
        """Encode each word to packed tokens, batching the words that have a stable split point at both ends."""
        texts = np.asarray(words.cast(pa.large_string())).tolist()
        batchable_idx, batches = [], []
        for idx, word in enumerate(texts):
            if (
                self._splits_words
                and word[0] in " \n"
                and not word[-1].isspace()
                and _is_nfc(word)
            ):
                batchable_idx.append(idx)
            else:
                batches.append([idx])
        batches += [
            batchable_idx[i : i + WORDS_PER_CALL]
            for i in range(0, len(batchable_idx), WORDS_PER_CALL)
        ]
        packed = [b""] * len(texts)
        for batch in batches:
            for idx, tokens in zip(
                batch, self._encode_joined([texts[idx] for idx in batch]), strict=True
            ):
                packed[idx] = tokens
        return packed

    def _encode_joined(self, words: list[str]) -> list[bytes]:
        encoded = self._model.encode("".join(words), add_special_tokens=False)
        tokens = np.empty(len(encoded), TOKEN_DTYPE)
        offsets = _offsets_to_array(encoded.offsets)
        word_starts = sizes_to_offsets(list(map(len, words)))[:-1]
        bounds = np.append(np.searchsorted(offsets[:, 0], word_starts), len(tokens))
        tokens["id"], tokens["offsets"] = (
            encoded.ids,
            offsets - word_starts[segment_ids(bounds), None],
        )
        packed = tokens.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((bounds * TOKEN_DTYPE.itemsize).tolist())
        ]


def _offsets_to_array(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(offsets), np.int64, 2 * len(offsets)
    ).reshape(-1, 2)


def _is_nfc(word: str) -> bool:
    return word.isascii() or unicodedata.is_normalized("NFC", word)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find the most common `SPLIT_CANDIDATE_PATTERN` matches directly in UTF-8 bytes, without decoding."""
    positions = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(WORD_DELIMITER_TABLE), bool)
        )
        + 2
    )
    prev_bytes = data[positions - 1]
    after_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    after_non_space = (prev_bytes > SPACE) & (
        (prev_bytes < 0x80) | ~IS_UNICODE_SPACE_BYTE[data[positions - 2]]
    )
    return positions[after_letter | after_non_space & (data[positions] <= SPACE)]


def _splits_words(config: dict) -> bool:
    """Return whether the tokenizer ends a word at every `SPLIT_CANDIDATE_PATTERN` match outside special tokens."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    def is_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_self_contained_word(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not depends_on_context and not re.search(r"[\s,.]", token["content"])

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in LOCAL_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and all(step == WORD_SPLIT or is_byte_level(step) for step in pre_tokenizers)
        and any(
            step == WORD_SPLIT or step.get("use_regex", True) for step in pre_tokenizers
        )
        and all(map(is_self_contained_word, config["added_tokens"]))
    )
