"""Generalized suffix automata over benchmark items, built on executors and stored as flat arrays.

Construction follows Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985), with word ids
as the alphabet. An automaton uses about 100x its input size in memory during construction and 10x once flattened.
"""

from __future__ import annotations

import functools
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.llm.batches import lengths_to_offsets, rebatch_by_group
from candlemill.llm.words import Words, WordSplitter
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Words are runs of ASCII alphanumerics and non-ASCII characters. Only A-Z is lowercased.
split_words = WordSplitter(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", lower_ascii=True)


class _States(NamedTuple):
    """States in CSR layout. State s has transitions ``first_move[s]`` to ``first_move[s + 1]``, sorted by word id."""

    first_move: np.ndarray
    move_words: np.ndarray
    move_targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray

    def walk(
        self, word_ids: list[int], max_length: float = math.inf
    ) -> Iterator[tuple[int, int]]:
        """Yield (state, length) of the longest match ending at each in-vocabulary word, capped at ``max_length``."""
        offsets, labels, targets, suffix_links, lengths = map(memoryview, self)
        state = match_len = 0
        for word_id in word_ids:
            while True:
                stop = offsets[state + 1]
                transition = bisect_left(labels, word_id, offsets[state], stop)
                if transition < stop and labels[transition] == word_id:
                    break
                state = suffix_links[state]
                match_len = lengths[state]
            state = targets[transition]
            match_len = min(match_len + 1, max_length)
            if lengths[suffix_links[state]] >= match_len:
                state = suffix_links[state]
            yield state, match_len


class _Windows(NamedTuple):
    """Windows in CSR layout. State s has windows ``first_window[s]`` to ``first_window[s + 1]``, sorted by size."""

    first_window: np.ndarray
    window_sizes: np.ndarray
    window_items: np.ndarray
    nearest_marked: (
        np.ndarray
    )  # nearest state with windows on each state's suffix link chain, including itself


_NUMBER_FIELDS = (*_States._fields, *_Windows._fields)
_SCHEMA = (
    "item_ids array<string>, vocabulary array<binary>, neighbours array<long>, shortest_window array<long>, "
    + ", ".join(f"{name} array<int>" for name in _NUMBER_FIELDS)
)


def build_automata(items_df: DataFrame, window: int) -> list[ItemAutomaton]:
    """Build one automaton per ``part`` from ``item_id`` and ``text``. The caller must limit the size of each part."""
    num_partitions = int(items_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = items_df.repartition(num_partitions, "part").sortWithinPartitions(
        "part"
    )
    table = partitioned_df.mapInArrow(
        functools.partial(_build_automaton_batches, window), _SCHEMA
    ).toArrow()
    return [
        ItemAutomaton({name: table[name][row].values for name in table.column_names})
        for row in range(len(table))
    ]


class ItemAutomaton:
    """Suffix automaton that accepts every word n-gram in a set of items, with each window marked on its state."""

    def __init__(self, arrays: dict[str, pa.Array]) -> None:
        self.states = _States(*(arrays[name].to_numpy() for name in _States._fields))
        self.windows = _Windows(*(arrays[name].to_numpy() for name in _Windows._fields))
        self.item_ids = arrays["item_ids"].to_pylist()
        self.vocabulary = arrays["vocabulary"].cast(pa.large_binary())
        self.neighbours = pd.Index(arrays["neighbours"].to_numpy())
        self.shortest_window = arrays["shortest_window"].to_numpy()

    def matches(self, words: Words) -> Iterator[tuple[int, int, int, list[str | None]]]:
        """Yield window matches as (start index, end index, length of the longest match ending there, item ids)."""
        window_offsets, sizes, item_indices, nearest_marked = map(
            memoryview, self.windows
        )
        suffix_links = memoryview(self.states.links)
        word_ids = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        for start, stop in self._promising_runs(word_ids, words.bounds):
            for end, (state, match_len) in enumerate(
                self.states.walk(word_ids[start:stop].tolist()), start + 1
            ):
                while state := nearest_marked[state]:
                    lo = window_offsets[state]
                    hi = bisect_right(sizes, match_len, lo, window_offsets[state + 1])
                    if hi > lo:
                        item_ids = [
                            self.item_ids[item_idx] for item_idx in item_indices[lo:hi]
                        ]
                        yield end - sizes[hi - 1], end, match_len, item_ids
                    state = suffix_links[state]

    def _promising_runs(
        self, word_ids: np.ndarray, text_offsets: np.ndarray
    ) -> Iterable[tuple[int, int]]:
        """Return candidate spans long enough to contain a window. Matching restarts at each unknown bigram."""
        is_boundary = np.ones(len(word_ids) + 1, bool)
        is_boundary[1:-1] = self.neighbours.get_indexer(_encode_bigrams(word_ids)) < 0
        is_boundary[text_offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        is_candidate = np.diff(span_offsets) >= np.minimum.reduceat(
            self.shortest_window[word_ids], span_offsets[:-1]
        )
        return zip(
            span_offsets[:-1][is_candidate].tolist(),
            span_offsets[1:][is_candidate].tolist(),
        )


class _AutomatonBuilder:
    """Mutable suffix automaton, built incrementally one word at a time."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def extend(self, state: int, word_id: int) -> int:
        """Append a word to the item prefix represented by ``state`` and return the extended prefix's state."""
        if word_id in self.moves[state]:
            return self._exact_target(state, word_id)
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and word_id not in self.moves[state]:
            self.moves[state][word_id] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, word_id)
        return new_state

    def flattened(self) -> _States:
        transitions = np.fromiter(
            (pair for outgoing in self.moves for pair in sorted(outgoing.items())),
            (np.int32, 2),
        )
        offsets = lengths_to_offsets(
            np.array([len(outgoing) for outgoing in self.moves])
        )
        return _States(
            offsets, *transitions.T, np.array(self.links), np.array(self.lengths)
        )

    def _exact_target(self, state: int, word_id: int) -> int:
        """Return a transition's target state, cloning it first if it also represents longer word sequences."""
        target = self.moves[state][word_id]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word_id) == target:
            self.moves[state][word_id] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1


def _build_automaton_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, part_slices in rebatch_by_group(batches, "part"):
        for rows in part_slices:
            arrays = {
                "item_ids": batch["item_id"][rows],
                **_build_automaton_arrays(batch["text"][rows], window),
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
            yield pa.record_batch(row)


def _build_automaton_arrays(texts: pa.Array, window: int) -> dict[str, pa.Array]:
    words = split_words(texts)
    builder = _AutomatonBuilder()
    items = [
        word_ids.tolist() for word_ids in np.split(words.codes, words.bounds[1:-1])
    ]
    for item in items:
        functools.reduce(builder.extend, item, 0)
    states = builder.flattened()
    numeric_fields = zip(
        _NUMBER_FIELDS, (*states, *_mark_windows(states, items, window)), strict=True
    )

    # Size of the shortest window containing each word. The last entry is a sentinel for unknown words (id -1).
    shortest_window = np.full(len(words.distinct) + 1, np.iinfo(np.int64).max)
    item_sizes = np.diff(words.bounds)
    np.minimum.at(
        shortest_window,
        words.codes,
        np.repeat(np.minimum(item_sizes, window), item_sizes),
    )
    return {
        "vocabulary": words.distinct.cast(pa.binary()),
        "neighbours": pa.array(np.unique(_encode_bigrams(words.codes))),
        "shortest_window": pa.array(shortest_window),
        **{name: pa.array(array.astype(np.int32)) for name, array in numeric_fields},
    }


def _mark_windows(states: _States, items: list[list[int]], window: int) -> _Windows:
    def iter_windows() -> Iterator[tuple[int, int, int]]:
        for item_idx, item in enumerate(items):
            size = min(window, len(item))
            yield from {
                (state, size, item_idx)
                for state, match_len in states.walk(item, size)
                if match_len == size
            }

    windows = np.fromiter(iter_windows(), (np.int32, 3))
    marked_states, sizes, item_indices = windows[np.lexsort(windows.T[::-1])].T
    counts = np.bincount(marked_states, minlength=len(states.links))
    is_marked = counts.tolist()
    suffix_links = states.links.tolist()
    nearest_marked = [0] * len(counts)
    for state in np.argsort(states.lengths)[1:].tolist():
        nearest_marked[state] = (
            state if is_marked[state] else nearest_marked[suffix_links[state]]
        )
    return _Windows(
        lengths_to_offsets(counts), sizes, item_indices, np.array(nearest_marked)
    )


def _encode_bigrams(word_ids: np.ndarray) -> np.ndarray:
    return word_ids[:-1].astype(np.int64) << 32 | word_ids[1:]
