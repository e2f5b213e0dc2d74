"""Vectorized word tokenization and n-gram hashing for a slice of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.codes))

    def gram_hashes(self, *sizes: int) -> list[np.ndarray]:
        """For each size, return the hash of the n-gram that starts at each word.

        N-grams are truncated at the end of their text and then hash differently from full ones.
        """
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[self.codes]
        remaining = self.remaining()
        rolling = np.zeros_like(word_hashes)
        hashes_by_size = {}
        for step in range(max(sizes)):
            shifted = word_hashes[step:]
            rolling[: len(shifted)] += shifted * (remaining[: len(shifted)] > step)
            rolling = mix64(rolling)
            if step + 1 in sizes:
                hashes_by_size[step + 1] = rolling.copy()
        return [hashes_by_size[size] for size in sizes]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Split the texts into non-empty words on any of the separators, which must be ASCII."""
    data, bounds = text_bytes(texts)
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = is_word_byte[data]
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = bounds[bounds < len(data)]
    is_word_start[text_starts] = in_word[text_starts]

    word_bytes = data[in_word]
    offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(word_bytes)
    ).dictionary_encode()
    word_bounds = np.searchsorted(np.flatnonzero(is_word_start), bounds)
    return TokenizedTexts(word_bounds, words.indices.to_numpy(), words.dictionary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
