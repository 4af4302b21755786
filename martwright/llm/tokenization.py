"""Batch tokenization using a Hugging Face ``tokenizers`` file."""

import json
import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from martwright.llm.arrays import (
    MEBIBYTE,
    counts_to_offsets,
    pack_binary,
    unpack_binary,
)

DEFAULT_FILE = "byte_bpe_50k.json"
CACHE_BYTES = 160 * MEBIBYTE
ENTRY_OVERHEAD_BYTES = 120
WORDS_PER_CALL = 128
# A run of Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer doesn't split.
PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-žα-ωА-я]+\z"
# This byte never occurs in UTF-8, so no BPE merge crosses it.
SEPARATOR_BYTE = 0xFF


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that is serialized with each task, so executors don't need a copy of its file."""

    definition: str = field(repr=False)
    size: int

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Pass a tokenizer file, or set TOKENIZER_DIR.")
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_text(encoding="utf-8")
        ids = tokenizers.Tokenizer.from_str(definition).get_vocab().values()
        return cls(definition, max(ids) + 1)

    def id_type(self, end_id: int = 0) -> str:
        """Return the narrowest little-endian unsigned dtype that fits every id and ``end_id``."""
        return "<u2" if max(self.size - 1, end_id) < 2**16 else "<u4"

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them.

        No special tokens are added except ``end_id``, if given. Null texts are treated as empty.
        """
        ids, offsets = _get_encoder(self.definition).encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _CachingEncoder:
    """An encoder that caches token ids by word, so each distinct word is encoded only once.

    This is exact for a plain byte-level tokenizer, whose tokens never span a word and the
    whitespace after it. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _is_plain_byte_level(config)
        reserved_chars = {
            char for token in config["added_tokens"] for char in token["content"]
        }
        self._is_mark = np.isin(
            range(256), list(map(ord, set(string.punctuation) - reserved_chars))
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._merger = tokenizers.Tokenizer(self._tokenizer.model)
        self._barrier_id = vocabulary.get(chr(SEPARATOR_BYTE))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            encoded_texts = [
                self._ids([text or ""]).tobytes() for text in texts.to_pylist()
            ]
            return unpack_binary(pa.array(encoded_texts, pa.binary()), "<u4")
        content, text_offsets = unpack_binary(texts)
        word_offsets = _find_word_boundaries(content, text_offsets, self._is_mark)
        words = pack_binary(content, word_offsets).dictionary_encode()
        ids, token_offsets = unpack_binary(
            self._look_up(words.dictionary).take(words.indices), "<u4"
        )
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False)
        encodings = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(~encodings.astype(bool))
        new_words = distinct_words.take(cache_misses).view(pa.string())
        is_plain = pc.match_substring_regex(new_words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for mask, encode in (
            (is_plain, self._merge_words),
            (~is_plain, self._encode_words),
        ):
            if mask.any():
                encoded = encode(new_words.filter(mask))
                encodings[cache_misses[mask]] = encoded.to_numpy(zero_copy_only=False)
                self._known_bytes += encoded.nbytes
        self._known.update(zip(words[cache_misses], encodings[cache_misses]))
        self._known_bytes += new_words.nbytes + len(new_words) * ENTRY_OVERHEAD_BYTES
        return pa.array(encodings, pa.large_binary())

    def _merge_words(self, words: pa.Array) -> pa.Array:
        """Encode words that need no pre-tokenization directly with the BPE model."""
        content, offsets = unpack_binary(words)
        code_points = _build_byte_alphabet()[
            np.insert(content, offsets[1:], SEPARATOR_BYTE)
        ]
        mapped_text = code_points.tobytes().decode("utf-16le")
        split_points = [
            *(offsets + np.arange(len(offsets)))[:-1:WORDS_PER_CALL],
            len(mapped_text),
        ]
        chunks = [
            mapped_text[start:end] for start, end in zip(split_points, split_points[1:])
        ]
        encoded_chunks = (
            self._merger.encode_batch_fast([chunk])[0].ids for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), "<u4")
        is_token = ids != self._barrier_id
        return pack_binary(
            ids[is_token], np.insert(np.cumsum(is_token)[~is_token], 0, 0)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes.

        Tokens cover their word exactly, so word boundaries can be recovered from token lengths.
        """
        texts = words.to_numpy(zero_copy_only=False).tolist()
        chunk_starts = range(0, len(texts), WORDS_PER_CALL)
        ids = np.concatenate(
            [self._ids(texts[start : start + WORDS_PER_CALL]) for start in chunk_starts]
        )
        offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), unpack_binary(words)[1]
        )
        return pack_binary(ids, offsets)

    def _ids(self, segments: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    # Spark already runs a task on each core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)


@lru_cache(maxsize=1)
def _build_byte_alphabet() -> np.ndarray:
    """Build the byte-to-Unicode table: printable bytes map to themselves, others to 256 and up."""
    printable = np.isin(
        range(256), list(map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet()))
    )
    return np.where(printable, range(256), 255 + np.cumsum(~printable)).astype("<u2")


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(
            chr(code_point) in model["vocab"] for code_point in _build_byte_alphabet()
        )
        and sum(chr(SEPARATOR_BYTE) in token for token in model["vocab"]) == 1
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not all("!" <= c <= "~" for c in token["content"])
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(
    content: np.ndarray, text_offsets: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Return byte offsets that are guaranteed to be token boundaries.

    These are text boundaries, whitespace after non-whitespace, and punctuation after a letter.
    """
    candidates = np.flatnonzero(content[3:] < ord("A"))
    prev3, prev2, prev1, current = (content[step:][candidates] for step in range(4))
    # Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    after_text = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
    # All characters with lead byte C3 are letters, except the signs × and ÷.
    after_letter = ((prev1 | 0x20) - ord("a") < 26) | (
        (prev2 == 0xC3) & (prev1 | 0x20 != 0xB7)
    )
    is_start = (((current == 0x20) | (current == 0x0A)) & after_text) | (
        is_punctuation[current] & after_letter
    )
    is_boundary = np.zeros(len(content) + 1, dtype=bool)
    is_boundary[text_offsets] = is_boundary[candidates[is_start] + 3] = True
    return np.flatnonzero(is_boundary)
