"""Encode documents as token ids with a pretrained tokenizer."""

import json
import os
from collections.abc import Callable
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridloom.errors import InputError
from gridloom.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_runs,
    to_list_array,
    sizes_to_offsets,
)
from gridloom.llm.columns import annotate
from gridloom.llm.scratch import broadcast_model
from gridloom.llm.words import WHITE_SPACE, Words, build_word_table

_PROBE = "Words, don't  change\nwith\ttheir 12 NEIGHBOURS: naïve (Café)!'s "
# ASCII and Latin letters, whose character classes and lowercase mappings are the same in all Unicode versions.
_LATIN = "".join(map(chr, (*range(0x21, 0x7F), *range(0xC0, 0x180))))
_WORDS = build_word_table(WHITE_SPACE)
_CACHE_BITS = 20
_CACHED_IDS = 1 << 23


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _make_word_encoder(
    tokenizer: Tokenizer, config: dict
) -> Callable[[str], list[int]]:
    """Build a function that encodes a single word, using a fast path where possible.

    A tokenizer spends most of its time per word tracking offsets through normalisation. If probing shows that it
    only lowercases and splits on a regex, Latin words are split here instead and the pieces are passed directly
    to the tokenizer's model.
    """
    encode_full = partial(_encode_text, tokenizer)
    model = tokenizer.model
    pattern = (
        (config["pre_tokenizer"] or {})
        .get("pretokenizers", [{}])[0]
        .get("pattern", {})
        .get("Regex")
    )
    if not pattern:
        return encode_full
    split = regex.compile(pattern).findall
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        ord(char): "".join(piece for piece, _ in pre_tokenize(char))
        for char in _LATIN.lower()
    }
    safe_chars = set(_LATIN) - {token["content"][0] for token in config["added_tokens"]}

    def encode_fast(word: str) -> list[int]:
        return [
            token.id
            for piece in split(word.lower())
            for token in model.tokenize(piece.translate(char_map))
        ]

    if any(
        encode_fast(word) != encode_full(word)
        for word in (*_PROBE.split(), *(f"a{2 * char}b" for char in _LATIN))
    ):
        return encode_full
    return lambda word: (
        encode_fast(word) if safe_chars.issuperset(word) else encode_full(word)
    )


class _WordCache:
    """Caches the token ids of recent words in a fixed-size table, identifying each word only by its 64-bit hash."""

    def __init__(self, encode_word: Callable[[str], list[int]]):
        self._encode_word = encode_word
        self._pool = np.empty(_CACHED_IDS, np.int32)
        self._used = 0
        self._table = np.zeros(
            1 << _CACHE_BITS,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        words = Words(texts, _WORDS, fold_case=False)
        if self._used + len(words.data) > _CACHED_IDS:
            self._table[:], self._used = 0, 0
        hashes = words.hashes()
        slots = ((hashes * GOLDEN_RATIO_64) >> np.uint64(64 - _CACHE_BITS)).view(
            np.int64
        )
        entries = self._table.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans = zip(
            words.starts[unique_misses].tolist(), words.ends[unique_misses].tolist()
        )
        new_entries = self._learn(
            hashes[unique_misses],
            [words.data[start:end].decode(errors="replace") for start, end in spans],
        )
        entries[misses], self._table[slots[unique_misses]] = (
            new_entries[inverse],
            new_entries,
        )

        word_idx, token_idx = expand_runs(entries["count"])
        return np.split(
            self._pool[entries["start"][word_idx] + token_idx],
            sizes_to_offsets(entries["count"])[words.bounds[1:-1]],
        )

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        encoded = list(map(self._encode_word, words))
        offsets = self._used + sizes_to_offsets(list(map(len, encoded)))
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._used : offsets[-1]], self._used = (
            list(chain.from_iterable(encoded)),
            offsets[-1],
        )
        return np.rec.fromarrays(
            [hashes, offsets[:-1], np.diff(offsets)], self._table.dtype
        )


class Encoder:
    """Encodes texts as token id arrays. Serialised as the tokenizer definition and initialised once per worker."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> _WordCache | None:
        """A word cache if the tokenizer drops whitespace and so encodes each word independently, otherwise None."""
        per_word_ids = [
            token
            for word in _PROBE.split()
            for token in _encode_text(self._tokenizer, word)
        ]
        if per_word_ids != _encode_text(self._tokenizer, _PROBE):
            return None
        return _WordCache(
            _make_word_encoder(self._tokenizer, json.loads(self._definition))
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self._words:
            return self._words.encode(texts)
        return [
            np.array(
                _encode_text(self._tokenizer, text.decode(errors="replace")), np.int32
            )
            for text in texts
        ]


def tokenize(
    documents: DataFrame, tokenizer_file: str, eos_id: int, *, text_column: str = "text"
) -> DataFrame:
    """Append `token_ids`: the token ids of the full text, without added special tokens, followed by `eos_id`.

    `tokenizer_file` is a JSON file in the `tokenizers` library's format and is only needed on the driver. A
    null or empty text yields only `eos_id`. Duplicate rows are each encoded, an empty DataFrame stays empty, and
    an existing `token_ids` column is replaced.
    """
    # The broadcast size depends on the vocabulary, not on the corpus.
    encoder = broadcast_model(
        documents.sparkSession,
        Encoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )
    eos_suffix = np.array([eos_id], np.int32)

    def tokenize_batch(texts: list[bytes]) -> dict:
        encoded = encoder.value.encode(texts)
        flat_ids = np.concatenate(
            [part for ids in encoded for part in (ids, eos_suffix)]
        )
        return {"token_ids": to_list_array([len(ids) + 1 for ids in encoded], flat_ids)}

    return annotate(documents, text_column, "token_ids array<int>", tokenize_batch)
