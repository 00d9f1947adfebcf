"""Vectorized word tokenization of text batches, so downstream work runs once per distinct word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candlemill.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    concat_ranges,
)
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

ASCII_SPACE = rb"[\x20\x09-\x0D]"

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, concatenated in input order."""

    distinct: pa.Array  # dictionary of distinct words, as bytes
    codes: np.ndarray  # each word's index into ``distinct``
    bounds: np.ndarray  # word offsets: text i spans bounds[i]:bounds[i + 1]
    starts: (
        np.ndarray
    )  # with ``ends``, each word's byte range in the concatenated texts
    ends: np.ndarray


class WordSplitter:
    """Tokenize texts into words: maximal runs of bytes outside the character class ``separators``."""

    def __init__(self, separators: bytes, lower_ascii: bool) -> None:
        all_bytes = bytes(range(256))
        self.separators = b"".join(re.findall(separators, all_bytes))
        self.is_word_byte = bytes(byte not in self.separators for byte in all_bytes)
        self.spelling = all_bytes.lower() if lower_ascii else None

    def __call__(self, texts: pa.Array) -> Words:
        data, starts, ends, bounds = self._places(texts)
        words = to_binary_array(
            data.translate(self.spelling, self.separators),
            lengths_to_offsets(ends - starts),
        )
        encoded = words.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, ends
        )

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash per word and each text's word offsets. Words are read in place, in 8-byte chunks."""
        data, starts, ends, bounds = self._places(texts)
        chunks = np.ndarray(
            len(data), "<u8", data.translate(self.spelling) + bytes(8), strides=1
        )

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                (chunks[offsets] & _BYTE_PREFIX_MASKS.take(remaining, mode="clip"))
                + splitmix64(remaining)
            )

        hashes = hash_chunks(starts, ends - starts)
        long_words = np.flatnonzero(ends - starts > 8)
        tail_counts = (ends[long_words] - starts[long_words] - 1) // 8
        offsets = np.repeat(starts[long_words], tail_counts) + 8 * concat_ranges(
            np.ones_like(long_words), tail_counts
        )
        tail_hashes = hash_chunks(
            offsets, np.repeat(ends[long_words], tail_counts) - offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes.view(np.int64), bounds

    def _places(
        self, texts: pa.Array
    ) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        data, text_offsets = byte_view(texts)
        in_word = np.frombuffer(data.translate(self.is_word_byte), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return (
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, text_offsets),
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each non-empty byte string to 64 bits by summing the hashes of its (position, byte) pairs."""
    data, offsets = byte_view(words)
    positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
    return np.add.reduceat(
        splitmix64(positions << 8 | np.frombuffer(data, np.uint8)), offsets[:-1]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection that distributes 64-bit integers uniformly."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
