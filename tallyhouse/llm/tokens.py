"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats. A byte-level tokenizer never merges across word boundaries, so each worker encodes
each distinct word once and caches the result. The token ids are identical to the library's output.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import filterfalse
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.runtime import kept_for_step
from tallyhouse.llm.text_arrays import SPACE, slice_by_offsets, to_utf8_buffers

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
REMEMBERED_WORDS = 650_000
# Larger batches of text have a lower proportion of distinct words.
TEXT_BYTES_PER_CALL = 4 << 20

_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 2048
_WORDS_PER_TEXT = 64
# A space followed by Latin-1 letters, which byte-level pre-tokenization does not split.
_PLAIN_WORD = re.compile(
    rb" (?=.)[A-Za-z]*(?:\xc3[\x80-\x96\x98-\xb6\xb8-\xbf][A-Za-z]*)*"
)
# Byte-level vocabularies map unprintable Latin-1 bytes to consecutive code points starting at 256.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None
) -> Broadcast[str]:
    """Broadcast a vocabulary file to the executors. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@kept_for_step
def encoder_for(vocabulary: str) -> Encoder:
    """Return this process's encoder, whose word cache is reused across tasks."""
    return Encoder(vocabulary)


class Encoder:
    """Encodes whole texts, without adding special tokens, padding or truncation."""

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.remembers_words = _encodes_word_by_word(json.loads(vocabulary))
        self._token_bytes = np.array(
            [len(self.tokenizer.id_to_token(token) or "") for token in range(self.size)]
        )
        self._bare_model = Tokenizer(self.tokenizer.model)
        self._memory: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, eos_id: int) -> list[np.ndarray]:
        """Return the token ids of each text, followed by ``eos_id``. Nulls are treated as empty."""
        eos = np.array([eos_id], self.dtype)
        if self.remembers_words:
            return [np.concatenate((ids, eos)) for ids in self._encode_by_word(texts)]
        encodings = self.tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        return [np.array([*encoding.ids, eos_id], self.dtype) for encoding in encodings]

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = to_utf8_buffers(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = slice_by_offsets(data, boundaries).dictionary_encode()
        ids, starts = to_utf8_buffers(
            pa.array(
                self._ids_of(_to_bytes_list(words.dictionary)), pa.large_binary()
            ).take(words.indices)
        )
        return np.split(
            ids.view(self.dtype),
            starts[np.searchsorted(boundaries, offsets[1:-1])] // self.dtype.itemsize,
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        cached_ids = list(map(self._memory.get, words))
        cache_misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        new_entries = dict(
            self._word_by_word(
                list(filter(_PLAIN_WORD.fullmatch, cache_misses)),
                self._encode_plain_words,
            )
        )
        new_entries.update(
            self._word_by_word(
                list(filterfalse(new_entries.__contains__, cache_misses)),
                self._encode_any_words,
            )
        )
        if len(self._memory) + len(new_entries) <= REMEMBERED_WORDS:
            self._memory.update(
                entry
                for entry in new_entries.items()
                if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return [ids or new_entries[word] for word, ids in zip(words, cached_ids)]

    def _word_by_word(
        self, words: list[bytes], encode: Callable[[list[bytes]], list[int]]
    ) -> Iterator[tuple]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = np.array(encode(batch), self.dtype)
            ends = np.searchsorted(
                np.cumsum(self._token_bytes[ids]),
                np.cumsum([0, *map(len, batch)]),
                "right",
            )
            yield from zip(
                batch, _to_bytes_list(slice_by_offsets(ids, ends * self.dtype.itemsize))
            )

    def _encode_any_words(self, words: list[bytes]) -> list[int]:
        return _encode_pretokenized(self.tokenizer, [word.decode() for word in words])

    def _encode_plain_words(self, words: list[bytes]) -> list[int]:
        """Encode plain words without the pre-tokenizer. Concatenation is safe since no token spans a word boundary."""
        texts = (
            b"".join(words[start : start + _WORDS_PER_TEXT])
            for start in range(0, len(words), _WORDS_PER_TEXT)
        )
        return _encode_pretokenized(
            self._bare_model,
            [
                codecs.charmap_decode(text, "strict", _BYTE_TO_UNICODE)[0]
                for text in texts
            ],
        )


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert to a list like ``to_pylist``, but without creating an intermediate Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _encode_pretokenized(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    return tokenizer.encode_batch_fast(
        [texts], is_pretokenized=True, add_special_tokens=False
    )[0].ids


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where byte-level pre-tokenization splits regardless of context.

    It always splits between a visible character and a space or line feed, and between a letter and a comma or period.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    lead = data[:-2]
    before = data[1:-1]
    after = data[2:]
    is_visible = ((before > SPACE) & (before < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF)
    )
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_whitespace = (after == SPACE) | (after == ord("\n"))
    is_punctuation = (after == ord(",")) | (after == ord("."))
    is_boundary[2:-1] = (is_visible & is_whitespace) | (is_letter & is_punctuation)
    return is_boundary


def _encodes_word_by_word(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    modifies_input = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_unsupported_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        not uses_byte_level_regex
        or modifies_input
        or has_unsupported_options
        or model.get("type") != "BPE"
    ):
        return False
    space = _BYTE_TO_UNICODE[SPACE]
    plain_chars = {
        _BYTE_TO_UNICODE[byte] for byte in (SPACE, 0xC3, *range(0x80, 0xC0))
    } | {*ascii_letters}
    has_multiword_tokens = any(
        space in token.lstrip(space) and {*token} <= plain_chars
        for token in model["vocab"]
    )
    return not has_multiword_tokens and all(
        map(_is_single_word_token, config["added_tokens"])
    )


def _is_single_word_token(token: dict) -> bool:
    padded_bytes = np.frombuffer(f"aa{token['content']}".encode(), np.uint8)
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    has_symbols = token["content"].isascii() and re.search(
        "[^A-Za-z ]", token["content"]
    )
    return (
        bool(has_symbols)
        and not is_context_sensitive
        and not _word_boundary_mask(padded_bytes).any()
    )
