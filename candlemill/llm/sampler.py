"""Task logic for each step of the distributed Gibbs sampler for a Pitman-Yor n-gram model.

The model contains every n-gram in the corpus, so it is never collected or broadcast. ``ngram_shards`` partitions the
n-grams into shards that each hold complete restaurants (see ``seating`` for the Chinese restaurant terminology). The
shared root and the few restaurants too large for one shard are split into *word partitions* (``kitchen`` in method and
field names), which co-locate a word's tables with those of its parents.

A Gibbs sweep has a top-down and a bottom-up pass. The word partitions sample their dish weights, the shards resample
their table counts and report the resulting parent customer counts, and the word partitions then resample their own.
Only the shared restaurants' totals and the strength log-likelihoods are aggregated centrally. Most n-grams occur once
and have a fixed table count, so sweeps process only the remaining *active* dishes, which form a shard's *core*.
Finally, each shard returns its n-grams' predictive probabilities, averaged over the last sweeps, to the corpus parts
that sent them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from candlemill.llm.batches import lengths_to_offsets
from candlemill.llm.blocks import Block, Inbox, ScatterBlock, decode_block_arrays
from candlemill.llm.grouping import sum_by_index, factorize_rows, stable_argsort
from candlemill.llm.ngram_shards import ShardMap, read_ngrams
from candlemill.llm.seating import (
    Franchise,
    PitmanYorPrior,
    build_franchise,
    sample_new_table_weights,
    compute_strength_log_likelihoods,
)
from candlemill.llm.words import splitmix64
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

SCORE_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
# Additive smoothing constant for the baseline's word counts.
BASE_SMOOTHING = 0.1

_SHARDS_PER_WORD_PARTITION = 8
# Fixed-point scales for serializing log values. The rounding error is far below the sampling noise.
_LOG_SCALE = 1 << 17
_LIKELIHOOD_SCALE = 1 << 10


class Sample(NamedTuple):
    """Global state that all tasks need after a sweep: the shared restaurants' totals and the strengths."""

    number: int
    totals: np.ndarray
    strengths: list[float]


class _Shard(NamedTuple):
    """A shard's restaurants, direct customer counts (``own``), and each placeholder's word partition (``kitchens``).

    In a core, ``alone`` counts the excluded singleton customers per level and restaurant.
    """

    franchise: Franchise
    own: np.ndarray
    kitchens: np.ndarray
    alone: Sequence[np.ndarray] = ()

    @classmethod
    def read(cls, inbox: Inbox, kind: str) -> _Shard:
        franchise, direct_counts, partition_ids, *singletons = _read_franchise(
            inbox, kind
        )
        return cls(franchise, direct_counts, partition_ids, singletons)

    def block(self, kind: str, shard_id: int) -> Block:
        return _franchise_to_block(
            kind, shard_id, self.franchise, self.own, self.kitchens, *self.alone
        )

    def core(self, active: np.ndarray, tables: np.ndarray) -> _Shard:
        fixed = tables * ~active
        partition_ids = self.kitchens[active[: len(self.kitchens)]]
        direct_counts = self.franchise.customers(self.own, fixed)[active]
        singletons = [
            sum_by_index(self.franchise.restaurants[dishes], fixed[dishes])
            for dishes in self.franchise.levels
        ]
        return _Shard(
            self.franchise.restricted(active), direct_counts, partition_ids, singletons
        )

    def to_kitchens(
        self, kind: str, shard_id: int, *columns: np.ndarray
    ) -> ScatterBlock:
        return ScatterBlock.by_row(kind, self.kitchens, shard_id, columns)

    def from_kitchens(self, inbox: Inbox, num_columns: int = 1) -> np.ndarray:
        columns = np.empty((num_columns, len(self.kitchens)), np.int64)
        columns[:, stable_argsort(self.kitchens)] = inbox.rows(
            "weights", num_columns
        ).columns
        return columns


class _WordPartition(NamedTuple):
    """The dishes for a subset of words across all shared restaurants.

    ``sizes`` holds the number of placeholders in each of ``shards``, and ``dishes`` maps those placeholders to dishes.
    ``counts`` holds the training frequency of each dish's word or, in a core, the dish's number of fixed customers.
    """

    franchise: Franchise
    counts: np.ndarray
    shards: np.ndarray
    sizes: np.ndarray
    dishes: np.ndarray

    @classmethod
    def read(cls, inbox: Inbox, kind: str) -> _WordPartition:
        *fields, dish_deltas = _read_franchise(inbox, kind)
        return cls(*fields, dish_deltas.cumsum())

    def block(self, kind: str, partition_id: int) -> Block:
        return _franchise_to_block(
            kind, partition_id, *self[:-1], np.diff(self.dishes, prepend=0)
        )

    def to_shards(self, partition_id: int, *columns: np.ndarray) -> ScatterBlock:
        """Build the responses to the shards. Rows are in request order, so no keys need to be sent."""
        return ScatterBlock(
            "weights",
            self.shards,
            partition_id,
            self.sizes,
            [column[self.dishes] for column in columns],
        )


@dataclass(frozen=True)
class Sampler:
    """Sampler steps that process the blocks of one shard, word partition or corpus part."""

    shard_map: Broadcast
    log_stirling: Broadcast
    discount: float
    strengths: tuple[float, ...]
    seed: int

    @property
    def map(self) -> ShardMap:
        return self.shard_map.value

    @property
    def kitchens(self) -> int:
        return self.map.shards // _SHARDS_PER_WORD_PARTITION

    def open_shard(self, shard_id: int, inbox: Inbox) -> Iterator[Block | ScatterBlock]:
        """Build a shard's restaurants from its n-grams, and initialize each non-empty dish with one table."""
        part_ids, sizes, (counts, anchors, words, *contexts) = read_ngrams(
            inbox, self.map.order
        )
        placeholders, unique_indices = factorize_rows(anchors, words)
        masks = [
            self.map.shared_lengths[anchors] < length
            for length in range(self.map.order)
        ]
        levels = (
            (
                mask,
                factorize_rows(
                    anchors[mask], *(context[mask] for context in contexts[:length])
                )[0],
            )
            for length, mask in enumerate(masks)
        )
        franchise, dishes = build_franchise(placeholders, placeholders, levels)
        anchors, words = anchors[unique_indices], words[unique_indices]
        partition_ids = (splitmix64(words) % self.kitchens).view(np.int64)
        shard = _Shard(
            franchise,
            sum_by_index(dishes, counts, len(franchise.parents)),
            partition_ids,
        )
        yield shard.block("layout", shard_id)
        yield Block(
            "askers", shard_id, shard_id, [part_ids, sizes, np.diff(dishes, prepend=0)]
        )

        tables = franchise.first_tables(shard.own)
        active = franchise.can_move(shard.own)
        core = shard.core(active, tables)
        customers = franchise.customers(shard.own, tables)
        yield core.block("core", shard_id)
        yield shard.to_kitchens(
            "entries",
            shard_id,
            anchors,
            words,
            sum_by_index(placeholders, counts),
            customers,
            active,
        )
        yield from self._shard_report(
            shard_id, 0, core, customers[active], tables[active]
        )

    def open_kitchen(self, partition_id: int, inbox: Inbox) -> Iterator[Block]:
        """Build the dishes referenced by the shards' placeholders, and their ancestors up to the base distribution."""
        shard_ids, sizes, (anchors, words, counts, customers, active) = inbox.rows(
            "entries", 5
        )
        masks = (
            self.map.shared_lengths[anchors] >= length
            for length in range(self.map.order)
        )
        levels = (
            (mask, suffixes[anchors[mask]])
            for mask, suffixes in zip(masks, self.map.ancestors)
        )
        franchise, dishes = build_franchise(np.zeros_like(anchors), words, levels)
        word_indices = factorize_rows(words)[0]
        word_counts = np.zeros_like(franchise.parents)
        word_counts[dishes] = sum_by_index(word_indices, counts)[word_indices]
        yield _WordPartition(franchise, word_counts, shard_ids, sizes, dishes).block(
            "layout", partition_id
        )

        direct_counts, fixed = (
            sum_by_index(dishes, values, len(word_counts))
            for values in (customers, customers * (active == 0))
        )
        active_sizes = np.diff(lengths_to_offsets(active)[lengths_to_offsets(sizes)])
        yield _WordPartition(
            franchise, fixed, shard_ids, active_sizes, dishes[active > 0]
        ).block("core", partition_id)
        yield from self._kitchen_report(
            partition_id,
            0,
            franchise,
            direct_counts,
            franchise.first_tables(direct_counts),
        )

    def draw_weights(
        self, sample: Broadcast, partition_id: int, inbox: Inbox
    ) -> Iterator[ScatterBlock]:
        partition = _WordPartition.read(inbox, "core")
        weights = self._kitchen_weights(
            partition,
            inbox,
            sample.value,
            self._rng(sample.value, "weights", partition_id),
        )
        yield partition.to_shards(partition_id, _quantize_probabilities(weights))

    def reseat_shard(
        self, sample: Broadcast, shard_id: int, inbox: Inbox
    ) -> Iterator[Block | ScatterBlock]:
        franchise, direct_counts, _, singletons = core = _Shard.read(inbox, "core")
        (tables,), (quantized_weights,) = inbox.arrays(
            "seating", sample.value.number
        ), core.from_kitchens(inbox)
        prior = self._prior(sample.value)
        rng = self._rng(sample.value, "shard", shard_id)
        totals = franchise.totals(
            customers := franchise.customers(direct_counts, tables), tables, singletons
        )
        weights = franchise.weights(
            customers,
            tables,
            totals[:-1],
            _dequantize_probabilities(quantized_weights),
            prior,
            rng,
        )
        tables = franchise.reseated(
            direct_counts,
            sample_new_table_weights(totals, prior, rng),
            weights,
            prior,
            rng,
        )
        yield core.to_kitchens(
            "customers",
            shard_id,
            customers := franchise.customers(direct_counts, tables),
        )
        yield from self._shard_report(
            shard_id, sample.value.number + 1, core, customers, tables
        )

    def reseat_kitchen(
        self, sample: Broadcast, partition_id: int, inbox: Inbox
    ) -> Iterator[Block]:
        """Resample a word partition's table counts.

        Seeding reproduces the dish weights sent to the shards and gives all word partitions the same new-table weights.
        """
        previous = sample.value
        partition = _WordPartition.read(inbox, "core")
        prior = self._prior(sample.value)
        weights = self._kitchen_weights(
            partition,
            inbox,
            previous,
            rng := self._rng(previous, "weights", partition_id),
        )
        new_table_weights = sample_new_table_weights(
            [previous.totals] * self.map.order, prior, self._rng(previous, "appetites")
        )
        direct_counts = partition.counts + sum_by_index(
            partition.dishes, *inbox.rows("customers", 1).columns, len(weights)
        )
        tables = partition.franchise.reseated(
            direct_counts, new_table_weights, weights, prior, rng
        )
        return self._kitchen_report(
            partition_id,
            previous.number + 1,
            partition.franchise,
            direct_counts,
            tables,
        )

    def sample_from(self, sweep: int, indices: np.ndarray, sums: np.ndarray) -> Sample:
        """Finish a sweep by sampling each level's strength. Reports hold log-likelihoods, then the shared totals."""
        lengths = self.map.shared_lengths
        order = self.map.order
        aggregated = sum_by_index(indices, sums, self._evidence_size + 2 * len(lengths))
        totals = aggregated[self._evidence_size :].reshape(-1, 2).T
        log_likelihoods = (
            aggregated[: self._evidence_size].reshape(order, -1) / _LIKELIHOOD_SCALE
        )
        log_likelihoods += self._evidence(
            [totals[:, lengths == length] for length in range(order)]
        )
        noise = np.random.default_rng([self.seed, sweep]).gumbel(
            size=log_likelihoods.shape
        )
        return Sample(
            sweep,
            totals,
            [
                self.strengths[index]
                for index in (log_likelihoods + noise).argmax(axis=1)
            ],
        )

    def predict_in_kitchen(
        self, samples: list[Broadcast], partition_id: int, inbox: Inbox
    ) -> Iterator[ScatterBlock]:
        partition = _WordPartition.read(inbox, "layout")
        weights = (
            _quantize_probabilities(
                self._kitchen_weights(partition, inbox, sample.value)
            )
            for sample in samples
        )
        yield partition.to_shards(partition_id, partition.counts, *weights)

    def predict_in_shard(
        self, samples: list[Broadcast], shard_id: int, inbox: Inbox
    ) -> Iterator[ScatterBlock]:
        franchise, direct_counts, *_ = shard = _Shard.read(inbox, "layout")
        (word_counts, *placeholder_weights), prob_sums = shard.from_kitchens(
            inbox, 1 + len(samples)
        ), np.zeros(len(direct_counts))
        tables = franchise.first_tables(direct_counts)
        active = np.flatnonzero(franchise.can_move(direct_counts))
        for sample, quantized_weights in zip(samples, placeholder_weights):
            (tables[active],) = inbox.arrays("seating", sample.value.number)
            totals = franchise.totals(
                customers := franchise.customers(direct_counts, tables), tables
            )
            prob_sums += franchise.weights(
                customers,
                tables,
                totals,
                _dequantize_probabilities(quantized_weights),
                self._prior(sample.value),
            )
        part_ids, sizes, dish_deltas = inbox.arrays("askers")
        dishes = dish_deltas.cumsum()
        columns = (
            franchise.handed_down(word_counts),
            _quantize_probabilities(prob_sums / len(samples)),
        )
        yield ScatterBlock(
            "answers", part_ids, shard_id, sizes, [column[dishes] for column in columns]
        )

    def score_part(self, part_id: int, inbox: Inbox) -> Iterator[Block]:
        *columns, occurrences, doc_indices = inbox.arrays("texts")
        word_counts, quantized_probs = inbox.rows("answers", 2).columns
        smoothed_total = self.map.train_tokens + BASE_SMOOTHING * (
            self.map.train_words + 1
        )
        per_ngram = (
            word_counts > 0,
            np.log10((word_counts + BASE_SMOOTHING) / smoothed_total),
            -quantized_probs / _LOG_SCALE,
        )
        n_known, *scores = (
            np.bincount(doc_indices, np.repeat(values, occurrences))
            for values in per_ngram
        )
        yield Block(
            "scores",
            part_id,
            part_id,
            [
                *columns,
                np.bincount(doc_indices),
                n_known,
                *np.array(scores).view(np.int64),
            ],
        )

    def _kitchen_weights(
        self,
        partition: _WordPartition,
        inbox: Inbox,
        sample: Sample,
        rng: np.random.Generator | None = None,
    ) -> np.ndarray:
        totals = [sample.totals] * self.map.order
        base_prob = 1 / (self.map.train_words + 1)
        customers, tables = inbox.arrays("seating", sample.number)
        return partition.franchise.weights(
            customers, tables, totals, base_prob, self._prior(sample), rng
        )

    def _shard_report(
        self,
        shard_id: int,
        sweep: int,
        core: _Shard,
        customers: np.ndarray,
        tables: np.ndarray,
    ) -> Iterator[Block]:
        log_likelihoods = self._evidence(
            core.franchise.totals(customers, tables, core.alone)
        ).ravel()
        yield Block("seating", shard_id, sweep, [tables])
        yield Block(
            "report",
            shard_id,
            sweep,
            [
                np.arange(len(log_likelihoods)),
                np.rint(log_likelihoods * _LIKELIHOOD_SCALE),
            ],
        )

    def _kitchen_report(
        self,
        partition_id: int,
        sweep: int,
        franchise: Franchise,
        direct_counts: np.ndarray,
        tables: np.ndarray,
    ) -> Iterator[Block]:
        customers = franchise.customers(direct_counts, tables)
        yield Block("seating", partition_id, sweep, [customers, tables])
        for totals in (
            level.T.ravel() for level in franchise.totals(customers, tables)
        ):
            yield Block(
                "report",
                partition_id,
                sweep,
                [self._evidence_size + np.flatnonzero(totals), totals[totals > 0]],
            )

    @property
    def _evidence_size(self) -> int:
        return self.map.order * len(self.strengths)

    def _evidence(self, totals: Sequence[np.ndarray]) -> np.ndarray:
        return np.array(
            [
                compute_strength_log_likelihoods(level, self.discount, self.strengths)
                for level in totals
            ]
        )

    def _prior(self, sample: Sample) -> PitmanYorPrior:
        return PitmanYorPrior(self.discount, sample.strengths, self.log_stirling.value)

    def _rng(
        self, sample: Sample, purpose: str, stream_id: int = 0
    ) -> np.random.Generator:
        """Return a generator seeded by sweep, stream and purpose, so a retried task draws the same values."""
        return np.random.default_rng(
            [self.seed, sample.number, stream_id, *purpose.encode()]
        )


def _franchise_to_block(
    kind: str, owner_id: int, franchise: Franchise, *extra_arrays: np.ndarray
) -> Block:
    bounds, parents, restaurants = franchise
    return Block(
        kind,
        owner_id,
        owner_id,
        [bounds, parents, np.diff(restaurants, prepend=0), *extra_arrays],
    )


def _read_franchise(inbox: Inbox, kind: str) -> tuple:
    bounds, parents, restaurant_deltas, *extra_arrays = inbox.arrays(kind)
    return Franchise(bounds, parents, restaurant_deltas.cumsum()), *extra_arrays


def _quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * -_LOG_SCALE).astype(np.int64)


def _dequantize_probabilities(quantized: np.ndarray) -> np.ndarray:
    return 10 ** (quantized / -_LOG_SCALE)


def score_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        doc_ids, has_id, is_train, n_tokens, n_known, base_score, score = (
            decode_block_arrays(block)
        )
        scores = {
            "base_score": base_score.view(np.float64),
            "score": score.view(np.float64),
        }
        counts = {"learned": is_train > 0, "n_tokens": n_tokens, "n_known": n_known}
        yield pa.record_batch(
            {"doc_id": pa.array(doc_ids, mask=has_id == 0), **counts, **scores}
        )
