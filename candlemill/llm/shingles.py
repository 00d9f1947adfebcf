"""Compute sets of 64-bit word shingle hashes for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from candlemill.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask
from candlemill.llm.words import ASCII_SPACE, WordSplitter, hash_words, splitmix64
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_split_words = WordSplitter(ASCII_SPACE, lower_ascii=True)


def compute_shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes as a flat array with per-text offsets.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with 1 to ``shingle_size`` words is one shingle.
    """
    words = _split_words(texts)
    counts = np.diff(words.bounds)
    padding = np.where(counts > 0, np.maximum(shingle_size - counts, 0), 0)
    padded_hashes = np.insert(
        hash_words(words.distinct)[words.codes], np.repeat(words.bounds[1:], padding), 0
    )

    rolling_hashes = np.zeros(max(len(padded_hashes) - shingle_size + 1, 0), np.uint64)
    for i in range(shingle_size):
        rolling_hashes ^= rolling_hashes >> np.uint64(29)
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded_hashes[i : i + len(rolling_hashes)]
    sizes = np.maximum(counts + padding - shingle_size + 1, 0)
    hashes = splitmix64(
        rolling_hashes[concat_ranges(lengths_to_offsets(counts + padding)[:-1], sizes)]
    )
    offsets = lengths_to_offsets(sizes)

    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
