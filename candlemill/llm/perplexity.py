"""Score texts with a hierarchical Pitman-Yor n-gram model trained on the corpus itself.

This module orchestrates the Spark jobs. See ``seating`` for the mathematics, ``ngram_shards`` for the partitioning,
and ``sampler`` for the task logic between shuffles.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import broadcast, text_or_empty
from candlemill.llm.blocks import BLOCK_SCHEMA, deliver, blocks_to_rows
from candlemill.llm.ngram_shards import deal_ngrams, build_shard_map
from candlemill.llm.sampler import SCORE_SCHEMA, Sampler, score_rows
from candlemill.llm.seating import compute_log_stirling_numbers
from candlemill.session import WorkArea, materialize, shuffles_released

SHARD_TOKENS = 1 << 20
# Candidate values for the strength (concentration) parameter, with a uniform prior.
STRENGTHS = tuple(2 ** (step / 2) for step in range(-2, 37))


def score_texts(
    docs: DataFrame,
    learn_from: Column | None = None,
    order: int = 2,
    discount: float = 0.75,
    strengths: Sequence[float] = STRENGTHS,
    burn_in: int = 4,
    samples: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = SHARD_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per input row with the ``score`` (log10 probability) and ``perplexity`` of its full text.

    The model predicts each token from the previous ``order`` - 1. It is trained on the rows where ``learn_from`` is
    true (default: all), which are flagged as ``learned``. Texts are split on ASCII whitespace, A-Z is lowercased, and
    an end-of-text token is appended. Tokens are compared by 64-bit hash. The base distribution is uniform over the
    training vocabulary plus one out-of-vocabulary token. Probabilities are averaged over ``samples`` sweeps after
    ``burn_in`` initial sweeps, and each sweep also samples one of ``strengths`` per context length. Scores are
    deterministic for the same rows and ``seed``.

    The output also includes ``doc_id``, ``n_tokens``, the in-vocabulary token count ``n_known``, the corpus-wide
    ``train_tokens``, and ``base_score``, a unigram baseline with additive smoothing of 0.1.

    A null or blank text has only the end-of-text token. IDs are integers and may be null or duplicated. Duplicate rows
    are trained on and scored once per occurrence, and identical texts get the same score. Without training data all
    scores are 0, and empty input returns no rows. Other columns are ignored. A task needs about 200 bytes per token of
    a shard or of the longest text. ``docs`` is scanned twice, so it should be materialized.
    """
    if (
        order < 2
        or samples < 1
        or burn_in < 0
        or not 0 < discount < 1
        or min(strengths) <= 0
    ):
        raise ValueError(
            "needs an order from 2, a sample, a discount between 0 and 1, and positive strengths"
        )
    spark = docs.sparkSession
    is_train = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    columns = F.col(id_column).cast("long"), text_or_empty(text_column), is_train
    texts = docs.select(*columns).toDF("id", "text", "learned")
    with shuffles_released(spark), ExitStack() as exit_stack:
        shard_map = build_shard_map(texts, order, shard_tokens)
        log_stirling = broadcast(spark, compute_log_stirling_numbers(discount))
        sampler = Sampler(
            broadcast(spark, shard_map), log_stirling, discount, tuple(strengths), seed
        )
        chain = _SamplerChain(texts, sampler, exit_stack)
        for sweep in range(burn_in + samples):
            chain.sweep(keep_earlier=sweep > burn_in)
        scores = materialize(chain.scores())
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return scores.withColumns(
        {
            "train_tokens": F.lit(shard_map.train_tokens).cast("long"),
            "perplexity": perplexity,
        }
    )


class _SweepCheckpoint(NamedTuple):
    """One sweep's seating state (``shards`` and ``kitchens``), the work area storing it, and the broadcast sample."""

    shards: DataFrame
    kitchens: DataFrame
    area: WorkArea
    sample: Broadcast


class _SamplerChain:
    """Run the sampler's Spark jobs. Each step is checkpointed to shared storage and deleted when no longer needed."""

    def __init__(
        self, texts: DataFrame, sampler: Sampler, exit_stack: ExitStack
    ) -> None:
        self.spark = texts.sparkSession
        self.sampler = sampler
        self.areas = exit_stack
        num_tasks = max(
            sampler.kitchens,
            min(self.spark.sparkContext.defaultParallelism, sampler.map.shards),
        )
        self.deliver = functools.partial(deliver, tasks=num_tasks)
        area = self._new_area()
        ngrams = texts.mapInArrow(
            functools.partial(deal_ngrams, sampler.shard_map), BLOCK_SCHEMA
        )
        self.shards = area.store(
            self.deliver([ngrams], sampler.open_shard, passed_on="texts"), by="kind"
        )
        self.kitchens = area.store(
            self.deliver(
                [_filter_by_kind(self.shards, "entries")], sampler.open_kitchen
            ),
            by="kind",
        )
        self.kept = [self._summed(0, self.shards, self.kitchens, self._new_area())]

    def sweep(self, keep_earlier: bool) -> None:
        prev = self.kept[-1]
        area = self._new_area()
        sampler = self.sampler
        prev_kitchens = [
            _filter_by_kind(self.kitchens, "core"),
            _filter_by_kind(prev.kitchens, "seating"),
        ]
        weights = self.deliver(
            prev_kitchens, functools.partial(sampler.draw_weights, prev.sample)
        )
        prev_shards = [
            _filter_by_kind(self.shards, "core"),
            _filter_by_kind(prev.shards, "seating"),
        ]
        shards = area.store(
            self.deliver(
                [*prev_shards, weights],
                functools.partial(sampler.reseat_shard, prev.sample),
            )
        )
        reseat_kitchen = functools.partial(sampler.reseat_kitchen, prev.sample)
        kitchens = area.store(
            self.deliver(
                [*prev_kitchens, _filter_by_kind(shards, "customers")], reseat_kitchen
            )
        )
        self.kept.append(
            self._summed(prev.sample.value.number + 1, shards, kitchens, area)
        )
        if not keep_earlier:
            self.kept.pop(0).area.release()

    def scores(self) -> DataFrame:
        samples = [checkpoint.sample for checkpoint in self.kept]
        kitchens = [
            _filter_by_kind(self.kitchens, "layout"),
            *(
                _filter_by_kind(checkpoint.kitchens, "seating")
                for checkpoint in self.kept
            ),
        ]
        shards = [
            _filter_by_kind(self.shards, "layout", "askers"),
            *(
                _filter_by_kind(checkpoint.shards, "seating")
                for checkpoint in self.kept
            ),
        ]
        weights = self.deliver(
            kitchens, functools.partial(self.sampler.predict_in_kitchen, samples)
        )
        predictions = self.deliver(
            [*shards, weights],
            functools.partial(self.sampler.predict_in_shard, samples),
        )
        scores = self.deliver(
            [_filter_by_kind(self.shards, "texts"), predictions],
            self.sampler.score_part,
        )
        return scores.mapInArrow(score_rows, SCORE_SCHEMA)

    def _summed(
        self, sweep_index: int, shards: DataFrame, kitchens: DataFrame, area: WorkArea
    ) -> _SweepCheckpoint:
        partial_stats = blocks_to_rows(
            shards.union(kitchens), "report", ["place", "value"]
        )
        totals = partial_stats.groupBy("place").sum("value").toArrow()
        sample = self.sampler.sample_from(
            sweep_index, *(column.to_numpy() for column in totals.columns)
        )
        return _SweepCheckpoint(shards, kitchens, area, broadcast(self.spark, sample))

    def _new_area(self) -> WorkArea:
        area = WorkArea(self.spark)
        self.areas.callback(area.release)
        return area


def _filter_by_kind(blocks: DataFrame, *kinds: str) -> DataFrame:
    return blocks.filter(F.col("kind").isin(*kinds))
