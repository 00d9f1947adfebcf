"""Detect and collapse periodic runs in text, such as the output of a generator stuck in a loop.

Words are processed as a stream, following Kosolobov, "Online Detection of Repetitions with Backtracking" (2015).
Whenever a block of 1, 2, 4, ... words ends at a multiple of its size, a matcher (a "catcher" in the paper) starts
searching for further occurrences of it. A repetition of period q contains such a block of about q/4 to q/2 words and
its copy, so a catcher expires after four times its block size and few are active at once. A match schedules a suffix
comparison, which later words may confirm as a square (a sequence immediately followed by itself). Consecutive squares
are merged into one run.
"""

from __future__ import annotations

import bisect
import functools
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.batches import with_arrow_columns, text_or_empty
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_RUN_WORDS = 12

# Longer spans are compared by Karp-Rabin fingerprint, with a collision probability of about length / 2**127.
_DIRECTLY_COMPARED = 64
_MODULUS, _BASE = 2**127 - 1, 3**79


class Run(NamedTuple):
    start: int
    length: int
    period: int


def find_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add each text's ``runs``, word count ``n_words``, ``collapsed`` text and remaining word count ``n_kept``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span of at
    least ``min_words`` words and at least twice its smallest ``period``. Runs may overlap, and are sorted by
    ``start``, then period. A word is dropped if it falls after the first period of any run that contains it; the
    remaining words are joined with single spaces.

    A null or blank text has no runs and collapses to an empty string. Rows are processed independently, so duplicates
    are preserved and empty input returns no rows. Existing output columns are overwritten, and no shuffle is needed.
    A text of n words takes O(n log n) time in the worst case, and about 200 bytes of memory per word.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    schema = "runs array<struct<start: long, length: long, period: long>>, n_words long, n_kept long, collapsed string"
    return with_arrow_columns(
        docs,
        [text_or_empty(text_column)],
        functools.partial(_collapse_texts, min_words),
        schema,
    )


def iter_runs(
    stream: Iterable[Hashable], min_words: int = MIN_RUN_WORDS
) -> Iterator[Run]:
    """Yield each run in a stream of words as soon as the word that terminates it is read."""
    detector, count = _RunDetector(min_words), 0
    words = detector.words
    open_runs = detector.open_runs
    pending = detector.due
    # Blocks that end at the same position share their last word, so catchers are indexed by that word and position.
    catchers: dict[Hashable, list[int]] = {}
    for count, word in enumerate(stream, 1):
        words.append(word)
        if open_runs:
            yield from detector.advance_runs()
        active_ends = [count]
        for end in catchers.get(word, ()):
            if count - end <= 4 * (end & -end) - 2:
                active_ends.append(end)
                detector.try_catch(end)
        catchers[word] = active_ends
        if count in pending:
            detector.report_squares()
    yield from (
        Run(start, count - start, period) for period, start in open_runs.items()
    )


class _RunDetector:
    """Track the words read so far, the start of each open run keyed by period, and the pending comparisons."""

    def __init__(self, min_words: int) -> None:
        self.min_words = min_words
        self.words: list[Hashable] = []
        self.open_runs: dict[int, int] = {}
        # Pending (period, start) comparisons, keyed by the word count at which their square would be complete.
        self.due: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._codes: dict[Hashable, int] = {}
        self._prints, self._powers = [0], [1]

    def advance_runs(self) -> list[Run]:
        """Extend the open runs with the latest word, and remove and return those it terminates."""
        words = self.words
        ended_periods = [
            period for period in self.open_runs if words[-1] != words[-1 - period]
        ]
        return [
            Run(start := self.open_runs.pop(period), len(words) - 1 - start, period)
            for period in ended_periods
        ]

    def try_catch(self, end: int) -> None:
        """Schedule a comparison if the current suffix matches one block before ``end``, but not two.

        A block of b words covers periods from 2b - 1 to 4b - 2. Only the first block of a repetition triggers a match.
        """
        count = len(self.words)
        period = count - end
        block = 1 << (period + 1).bit_length() - 2
        if (
            block > 1
            and self.words[end - 2] != self.words[-2]
            or self._is_in_open_run(end - 1, period)
        ):
            return
        if self._end_alike(end, count, block) and not self._end_alike(
            end, count, 2 * block
        ):
            sizes = range(block + 1, 2 * block)
            start = (
                end
                - block
                - bisect.bisect(
                    sizes, False, key=lambda size: not self._end_alike(end, count, size)
                )
            )
            self.due[start + max(2 * period, self.min_words)].append((period, start))

    def report_squares(self) -> None:
        """Open a run for each due comparison that still matches, unless a run with a smaller period covers it."""
        count = len(self.words)
        for period, start in sorted(self.due.pop(count)):
            is_square = self._end_alike(count - period, count, count - period - start)
            if is_square and not self._is_in_open_run(start, period):
                self.open_runs[period] = start

    def _is_in_open_run(self, place: int, period: int) -> bool:
        return any(
            start <= place and period % run_period == 0
            for run_period, start in self.open_runs.items()
        )

    def _end_alike(self, end: int, later_end: int, size: int) -> bool:
        """Return whether the spans of ``size`` words before ``end`` and ``later_end`` are equal."""
        if size > end:
            return False
        direct_size = min(size, _DIRECTLY_COMPARED)
        if (
            self.words[end - direct_size : end]
            != self.words[later_end - direct_size : later_end]
        ):
            return False
        return size == direct_size or self._fingerprint(
            later_end, size
        ) == self._fingerprint(end, size)

    def _fingerprint(self, end: int, size: int) -> int:
        """Return a span's Karp-Rabin fingerprint. Prefix hashes are computed lazily, as most texts never need them."""
        hashes, powers = self._prints, self._powers
        for word in self.words[len(hashes) - 1 : end]:
            hashes.append(
                (hashes[-1] * _BASE + self._codes.setdefault(word, len(self._codes)))
                % _MODULUS
            )
            powers.append(powers[-1] * _BASE % _MODULUS)
        return (hashes[end] - hashes[end - size] * powers[size]) % _MODULUS


def _collapse_texts(min_words: int, texts: pa.Array) -> list[tuple]:
    return list(
        zip(
            *(
                _collapse_runs(text.split(), min_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            )
        )
    )


def _collapse_runs(
    words: list[bytes], min_words: int
) -> tuple[list[Run], int, int, bytes]:
    runs = sorted(iter_runs(words, min_words), key=lambda run: (run.start, run.period))
    kept_words, position = [], 0
    for repeat_start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        kept_words += words[position:repeat_start]
        position = max(position, end)
    kept_words += words[position:]
    return runs, len(words), len(kept_words), b" ".join(kept_words)
