"""Turning texts into token ids inside tasks, with a vocabulary of the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reliefledger.llm.batches import TokenizedBatch

ID_BYTES = 4

# A task forgets the words that it has encoded once they fill this much. That costs time and changes no id.
MAX_CACHE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 256

# The letters of ASCII and Latin-1, on whose case and class all versions of Unicode agree.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
# A text on which encoding by word must agree with encoding it whole.
_PROBE_TEXT = " Some  WORDS,\n\tÉté!? it's (so). "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes without adding special tokens. The file is read where the job starts and travels with the tasks."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        return [self._ids(text).tobytes() for text in texts.to_pylist()]

    def _ids(self, text: str) -> np.ndarray:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )


class WordEncoder(TextEncoder):
    """The same ids several times faster, by encoding each different word only once per task.

    It takes a tokenizer that lower-cases, drops white space, parts letters from punctuation and marks word ends.
    """

    def __init__(self, path: str, memory_bytes: int = MAX_CACHE_BYTES):
        super().__init__(path)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._ends_word = np.array(
            [bool(suffix and token and token.endswith(suffix)) for token in tokens]
        )
        self._stems = _WordCache(memory_bytes)
        self._others = _WordCache(memory_bytes)
        if not suffix or self.encode(pa.array([_PROBE_TEXT])) != super().encode(
            pa.array([_PROBE_TEXT])
        ):
            raise ValueError(f"{path} cannot be applied word by word")

    def encode(self, texts: pa.Array) -> list[bytes]:
        # "Word", "word," and "word." share one stem, which alone is costly to encode.
        words = TokenizedBatch.of(texts)
        letters = pc.ascii_rtrim(words.distinct, string.punctuation)
        has_stem = pc.equal(pc.utf8_ltrim(letters, _LETTERS), "")
        stems = self._stems.get(
            pc.if_else(has_stem, pc.utf8_lower(letters), ""), self._encode_stems
        )
        others = pc.if_else(
            has_stem, pc.utf8_ltrim(words.distinct, _LETTERS), words.distinct
        )
        tokens = pc.binary_join_element_wise(
            stems, self._others.get(others, self._encode_others), b""
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.bounds, tokens.take(words.ids)), b""
        ).to_pylist()

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """In one call. Each stem but the empty one has exactly one token that ends a word."""
        ids = self._ids(" ".join(stems.to_numpy(zero_copy_only=False)))
        ends = (
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1).astype(np.int32)
            * ID_BYTES
        )
        offsets = ends[np.append(0, np.cumsum(pc.binary_length(stems).to_numpy() > 0))]
        return pa.Array.from_buffers(
            pa.binary(), len(stems), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )

    def _encode_others(self, words: pa.Array) -> pa.Array:
        return pa.array(super().encode(words), pa.binary())


class _WordCache:
    """Words that have been encoded, and their ids."""

    def __init__(self, max_bytes: int):
        self._max_bytes = max_bytes
        self._forget()

    def get(self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        if self._words.nbytes + self._tokens.nbytes > self._max_bytes:
            self._forget()
        # Dictionary encoding numbers values in order of appearance, so the known words keep their places.
        known = len(self._words)
        coded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        starts = range(known, len(coded.dictionary), _WORDS_PER_CALL)
        learned = [
            encode(coded.dictionary.slice(start, _WORDS_PER_CALL)) for start in starts
        ]
        self._words, self._tokens = coded.dictionary, pa.concat_arrays(
            [self._tokens, *learned]
        )
        return self._tokens.take(coded.indices[known:])

    def _forget(self) -> None:
        self._words, self._tokens = pa.array([], pa.string()), pa.array([], pa.binary())
