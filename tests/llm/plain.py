"""Naive reference implementations of the corpus operators, used as test oracles."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import numpy as np


def reference_runs(words: Sequence, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Find all periodic runs by brute force and return (start, length, period) tuples sorted by start and period."""
    vocab: dict = {}
    word_ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    min_period_by_span = {}
    for period in range(1, len(word_ids) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(min_words, 2 * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            min_period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapse(words: Sequence) -> list:
    drop_indices = {
        i
        for start, length, period in reference_runs(words)
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]


def reference_trie(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Build the trie report by enumerating all prefixes. Rows are sorted by minimum conversation ID and depth."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    words_saved = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            words_saved[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode().split()) if prefix else 0
            )
    rows = []
    for prefix, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        node_stats = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            words_saved[prefix],
        )
        rows.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                *node_stats,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)
