"""Encode text with a ``tokenizers`` file into little-endian unsigned 32-bit token ids."""

import codecs
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tillwright.errors import InputError
from tillwright.functions.columns import ColumnOrName
from tillwright.llm.batches import broadcast
from tillwright.llm.rows import to_utf8

ID_BYTES = 4
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_CHUNK_BYTES = 2**20
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 32
# UTF-8 encoded ASCII and Latin-1 letters, with an optional leading space.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(0x100)
)


class TokenEncoder:
    """Caching encoder that returns exactly the tokenizer's ids, without adding special tokens.

    Byte-level BPE never merges across words, and words repeat heavily in a corpus. Texts are
    therefore split at the tokenizer's own word boundaries, and only uncached words are encoded.
    Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_splitting(json.loads(tokenizer_json))
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield one binary value of token ids per UTF-8 text, in chunks of about 1 MB of text."""
        for chunk in _iter_chunks(texts, _CHUNK_BYTES):
            content = b"".join(chunk.to_pylist())
            text_offsets = np.append(0, np.cumsum(pc.binary_length(chunk)))
            is_start = np.zeros(len(content) + 1, bool)
            if self._by_word:
                _mark_word_starts(np.frombuffer(content, np.uint8), is_start[:-1])
                # Unmark each text's last byte, whose lookahead crossed into the next text.
                is_start[text_offsets - 1] = False
            is_start[text_offsets] = True
            word_offsets = np.flatnonzero(is_start)
            words = split_bytes(pa.py_buffer(content), word_offsets).dictionary_encode()
            _, id_offsets, ids = (
                self._ids_of(words.dictionary).take(words.indices).buffers()
            )
            first_word_indices = np.searchsorted(word_offsets, text_offsets)
            yield split_bytes(
                ids, np.frombuffer(id_offsets, np.int64)[first_word_indices]
            )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._cache.get, words))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for index in cache_misses:
            word = words[index]
            ids[index] = np.array(self._tokenize(word), "<u4").tobytes()
            if (
                len(self._cache) < _MAX_CACHED_WORDS
                and len(word) <= _MAX_CACHED_WORD_BYTES
            ):
                self._cache[word] = ids[index]
        return pa.array(ids, pa.large_binary())

    def _tokenize(self, text: bytes) -> list[int]:
        if self._by_word and _PLAIN_WORD.fullmatch(text):
            # A single word can skip pre-tokenization, which is two thirds of the tokenizer's work.
            byte_level_text, _ = codecs.charmap_decode(text, "strict", _BYTE_ALPHABET)
            return [
                token.id for token in self._tokenizer.model.tokenize(byte_level_text)
            ]
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids


def load_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast an encoder for a local tokenizer file. Workers reuse their word cache across tasks.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError("name a tokenizer file or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return broadcast(spark, TokenEncoder(Path(path).read_text(encoding="utf-8")))


def token_count(text: ColumnOrName, encoder: Broadcast) -> Column:
    """Return the number of tokens in the untruncated text, or 0 for null."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        byte_lengths = [pc.binary_length(ids) for ids in encoder.value.encode(texts)]
        return pc.divide(
            pa.chunked_array(byte_lengths, pa.int64()).combine_chunks(), ID_BYTES
        )

    return arrow_udf(count_tokens, "bigint")(to_utf8(text))


def split_bytes(content: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Return the slices between consecutive offsets as a zero-copy binary array."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), content]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _iter_chunks(texts: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Split texts into consecutive chunks of at most ``chunk_size`` bytes plus one text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_size
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (texts[start:end] for start, end in zip(starts, [*starts[1:], len(texts)]))


def _supports_word_splitting(config: dict) -> bool:
    """Return whether no token can span or depend on a :func:`_mark_word_starts` boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            set(token["content"]) & set(" \n.,")
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config.get("added_tokens", [])
        )
    )


def _mark_word_starts(byte_values: np.ndarray, is_start: np.ndarray) -> None:
    """Mark splits before a word's leading space or trailing ``.``/``,``, and around its newline."""
    current = byte_values[:-1]
    following = byte_values[1:]
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    may_be_space = (
        (following <= 32) | (following == 0xC2) | (following - np.uint8(0xE1) < 3)
    )
    is_start[:-1] = ((current == ord(" ")) | (current == ord("\n"))) & ~may_be_space
    is_start[1:] |= (current == ord("\n")) & ~may_be_space
    is_letter = (current | np.uint8(32)) - np.uint8(ord("a")) < 26
    # Lead byte 0xC3 starts a Latin-1 letter, except for the multiplication and division signs.
    is_letter[1:] |= (current[:-1] == 0xC3) & (current[1:] | np.uint8(32) != 0xB7)
    is_start[1:] |= is_letter & ((following == ord(".")) | (following == ord(",")))
