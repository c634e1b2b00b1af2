"""Lossless (byte-exact) tokenizers, and fast batch encoding with a pair of them."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridloom.llm.arrays import sizes_to_offsets

# Per-worker limit on the total bytes of cached words, counting an extra `_WORD_OVERHEAD` bytes per word.
WORD_CACHE_BYTES = 24 << 20
_WORD_OVERHEAD = 32
_PROBE_TEXT = "Words, don't  change\nwith\ttheir 12 345 NEIGHBOURS: naïve (Café)!'s \n\n end ".encode()


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible Latin-1 bytes are unchanged; the rest start at U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + i): byte for i, byte in enumerate(remapped)
    }


class ByteLevelTokenizer:
    """A lazily initialised byte-level tokenizer from the `tokenizers` library."""

    def __init__(self, definition: bytes):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""
        char_to_byte = _build_char_to_byte_map()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        vocab = enumerate(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        )
        return pa.array(
            [
                (
                    token.encode()
                    if i in added_tokens
                    else bytes(map(char_to_byte.get, token))
                )
                for i, token in vocab
            ]
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, encoded with a leading space."""
        encodings = self._tokenizer.encode_batch_fast(
            [f" {text}" for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


class PieceTokenizer:
    """A lazily initialised SentencePiece model that prepends a space to each text."""

    def __init__(self, definition: bytes):
        self._definition = definition

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""

        def token_to_bytes(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return pa.array(
            map(token_to_bytes, range(self._model.get_piece_size())), pa.binary()
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, encoded with a leading space. An empty text yields no ids."""
        return self._model.encode(texts, num_threads=1) if texts else []


SubwordTokenizer = ByteLevelTokenizer | PieceTokenizer


def load_tokenizer(path: str) -> SubwordTokenizer:
    """Load a `.json` file as a byte-level tokenizer, or any other file as a SentencePiece model."""
    return (ByteLevelTokenizer if path.endswith(".json") else PieceTokenizer)(
        Path(path).read_bytes()
    )


def _find_word_starts(data: bytes) -> np.ndarray:
    """Return a boolean mask of the spaces that follow a character known not to be whitespace."""
    padded = np.frombuffer(b"   " + data, np.uint8)
    # All non-ASCII whitespace, and the SentencePiece space marker, has a UTF-8 lead byte of C2 or E1 to E3.
    may_follow_whitespace = (
        (padded[2:-1] <= 0x20)
        | (padded[1:-2] == 0xC2)
        | (padded[:-3] - np.uint8(0xE1) < 3)
    )
    return (padded[3:] == 0x20) & ~may_follow_whitespace


def _words(texts: list[bytes], split: bool) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words of the texts, each with its leading space, and the index of each text's first word."""
    data = b" ".join([b"", *texts, b""])
    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    is_word_start = _find_word_starts(data) & split
    # A text's trailing space stays attached to the preceding word.
    is_word_start[text_offsets - 1], is_word_start[text_offsets] = False, True
    offsets = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return words, np.searchsorted(offsets, text_offsets)


def _encode_words(tokenizer: SubwordTokenizer, words: pa.BinaryArray) -> pa.ListArray:
    texts = [word[1:].decode(errors="replace") for word in words.to_pylist()]
    ids_type = pa.list_(pa.int32())
    batches = (texts[start : start + 1024] for start in range(0, len(texts) + 1, 1024))
    return pa.concat_arrays(
        [pa.array(tokenizer.encode(batch), ids_type) for batch in batches]
    )


def _supports_per_word_encoding(tokenizer: SubwordTokenizer) -> bool:
    """Check that no token spans a word boundary and that a word's tokens do not depend on its context."""
    text_ids, per_word_ids = (
        _encode_words(tokenizer, _words([_PROBE_TEXT], split)[0]).flatten()
        for split in (False, True)
    )
    return (
        text_ids == per_word_ids
        and not _find_word_starts(b"\n\n\n".join(tokenizer.spellings.to_pylist())).any()
    )


class TokenizerPair:
    """Encodes the same texts with two tokenizers.

    If both support it, texts are split into words and only uncached words are tokenized. The most frequent words
    are cached across calls, keyed by their bytes, so the ids are identical to those from encoding the full texts.
    """

    def __init__(
        self,
        a: SubwordTokenizer,
        b: SubwordTokenizer,
        memory_bytes: int = WORD_CACHE_BYTES,
    ):
        self.tokenizers = (a, b)
        self._memory_bytes = memory_bytes
        self._known = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)
        self._ids = [pa.array([], pa.list_(pa.int32()))] * 2

    @cached_property
    def cuts_words(self) -> bool:
        """Whether texts are encoded word by word."""
        return all(map(_supports_per_word_encoding, self.tokenizers))

    def encode(self, texts: list[bytes]) -> list[pa.ListArray]:
        """For each tokenizer, return the token ids of each UTF-8 text, encoded with a leading space."""
        words, text_bounds = _words(texts, self.cuts_words)
        n_cached = len(self._known)
        # Put cached words first so that they keep their dictionary indices and new words are appended.
        dict_encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        word_indices, self._known = (
            dict_encoded.indices[n_cached:],
            dict_encoded.dictionary,
        )
        self._ids = [
            pa.concat_arrays([ids, _encode_words(tokenizer, self._known[n_cached:])])
            for tokenizer, ids in zip(self.tokenizers, self._ids)
        ]
        per_word_ids = [ids.take(word_indices) for ids in self._ids]
        self._forget_rare_words(np.bincount(word_indices, minlength=len(self._known)))
        return [
            pa.ListArray.from_arrays(ids.offsets.take(text_bounds), ids.values)
            for ids in per_word_ids
        ]

    def _forget_rare_words(self, word_counts: np.ndarray) -> None:
        word_counts[: len(self._uses)] += self._uses
        self._uses, sizes = (
            word_counts,
            np.asarray(pc.binary_length(self._known)) + _WORD_OVERHEAD,
        )
        if sizes.sum() > self._memory_bytes:
            by_frequency = np.argsort(-word_counts, kind="stable")
            retained_indices = by_frequency[
                np.cumsum(sizes[by_frequency]) <= 0.7 * self._memory_bytes
            ]
            self._known, self._uses = (
                self._known.take(retained_indices),
                word_counts[retained_indices],
            )
            self._ids = [ids.take(retained_indices) for ids in self._ids]
