"""Test the distributed sampler against exact computations and a reference sampler. All texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm import blocks, grouping, queries, seating
from candlemill.llm.perplexity import score_texts
from candlemill.llm.words import ASCII_SPACE, WordSplitter
from candlemill.session import get_shared_folder
from tests.comparison import assert_same_rows, run_duckdb
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

DISCOUNT = 0.75


def tokens_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def ngrams_of(text: str | None, order: int) -> list[tuple[tuple, bytes]]:
    padded = [b""] * (order - 1) + tokens_of(text)
    return [
        (tuple(padded[end - order + 1 : end]), padded[end])
        for end in range(order - 1, len(padded))
    ]


def generate_markov_texts(count: int) -> list[str]:
    """Generate texts in which a word is often determined by the previous two words."""
    rng, texts = random.Random(3), []
    for _ in range(count):
        words = [0, 0]
        while rng.random() > 0.05:
            words.append(
                (3 * words[-1] + words[-2] + 1) % 23
                if rng.random() < 0.4
                else int(rng.paretovariate(0.7))
            )
        texts.append(" ".join(map(str, words[2:])))
    return texts


class ReferenceSampler:
    """Chinese restaurant process Gibbs sampler that tracks explicit tables and reseats one customer at a time."""

    def __init__(self, strength: float, base: float) -> None:
        self.strength = strength
        self.base = base
        self.rng = random.Random(0)
        self.sizes = defaultdict(list)
        self.customers = Counter()
        self.tables = Counter()

    def new_table_weight(self, context: tuple, word: bytes) -> float:
        backoff_prob = self.probability(context[1:], word) if context else self.base
        return (self.strength + DISCOUNT * self.tables[context]) * backoff_prob

    def probability(self, context: tuple, word: bytes) -> float:
        sizes = self.sizes[context, word]
        weight = (
            sum(sizes) - DISCOUNT * len(sizes) + self.new_table_weight(context, word)
        )
        return weight / (self.strength + self.customers[context])

    def seat(self, context: tuple, word: bytes) -> None:
        sizes = self.sizes[context, word]
        weights = [
            *(size - DISCOUNT for size in sizes),
            self.new_table_weight(context, word),
        ]
        (table,) = self.rng.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            self.tables[context] += 1
            if context:
                self.seat(context[1:], word)
        sizes[table] += 1
        self.customers[context] += 1

    def leave(self, context: tuple, word: bytes) -> None:
        sizes = self.sizes[context, word]
        (table,) = self.rng.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.customers[context] -= 1
        if not sizes[table]:
            del sizes[table]
            self.tables[context] -= 1
            if context:
                self.leave(context[1:], word)


def reference_scores(
    texts: list[str], num_train: int, order: int, strength: float
) -> np.ndarray:
    train_ngrams = [
        ngram for text in texts[:num_train] for ngram in ngrams_of(text, order)
    ]
    sampler = ReferenceSampler(
        strength, 1 / (len({word for _, word in train_ngrams}) + 1)
    )
    prob_sums = Counter()
    for ngram in train_ngrams:
        sampler.seat(*ngram)
    for sweep in range(40):
        for ngram in train_ngrams:
            sampler.leave(*ngram)
            sampler.seat(*ngram)
        if sweep >= 20:
            prob_sums.update(
                {
                    ngram: sampler.probability(*ngram)
                    for text in texts
                    for ngram in ngrams_of(text, order)
                }
            )
    return np.array(
        [
            sum(math.log10(prob_sums[ngram] / 20) for ngram in ngrams_of(text, order))
            for text in texts
        ]
    )


def partitions(customers: int) -> list[list[int]]:
    """Return the table sizes for every set partition of the given number of customers."""
    if not customers:
        return [[]]
    padded = ([*sizes, 0] for sizes in partitions(customers - 1))
    extended = (
        [size + (i == table) for i, size in enumerate(prev)]
        for prev in padded
        for table in range(len(prev))
    )
    return [list(filter(None, sizes)) for sizes in extended]


def drawn_tables(customers: int, rate: float, max_exact: int, draws: int) -> np.ndarray:
    prior = seating.PitmanYorPrior(
        DISCOUNT, [], seating.compute_log_stirling_numbers(DISCOUNT, max_exact)
    )
    return seating.sample_table_counts(
        np.full(draws, customers), np.full(draws, rate), prior, np.random.default_rng(0)
    )


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_block_serialization_round_trips(lists):
    (row,) = (
        blocks.Block("kind", 0, 0, [np.array(values, np.int64) for values in lists])
        .to_batch()
        .to_pylist()
    )
    assert [array.tolist() for array in blocks.decode_block_arrays(row)] == lists


@given(
    st.lists(
        st.lists(
            st.tuples(
                st.integers(0, 3), st.integers(-(2**63), 2**63 - 1), st.integers(0, 200)
            )
        )
    )
)
def test_scattered_rows_arrive_in_sender_order(sent):
    by_sender = [np.array(rows, np.int64).reshape(-1, 3).T for rows in [*sent, []]]
    scatters = [
        blocks.ScatterBlock.by_row("kind", receivers, sender, columns)
        for sender, (receivers, *columns) in enumerate(by_sender)
    ]
    table = pa.Table.from_batches(
        [scatter.to_batch() for scatter in reversed(scatters)]
    )
    for receiver in range(4):
        received = blocks.Inbox(
            table.filter(table["receiver"].to_numpy() == receiver)
        ).rows("kind", 2)
        assert list(zip(*received.columns)) == [
            row[1:] for rows in sent for row in rows if row[0] == receiver
        ]


@given(
    st.lists(
        st.tuples(
            *[st.sampled_from([0, 1, 2**21, 2**22 - 1, 2**22, 2**63, 2**64 - 1])] * 4
        )
    )
)
def test_factorize_rows_assigns_sorted_codes_for_any_bit_width(rows):
    codes, first_indices = grouping.factorize_rows(
        *np.array(rows, np.uint64).reshape(-1, 4).T.copy().view(np.int64)
    )
    distinct = sorted(set(rows))
    assert codes.tolist() == list(
        map(distinct.index, rows)
    ) and first_indices.tolist() == list(map(rows.index, distinct))


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "é", "\x00", " ", "\t", "abcdefgh", "12345678"])
        ).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = WordSplitter(ASCII_SPACE, lower_ascii=True).hashes(
        pa.array(texts, pa.string())
    )
    words = [word for text in texts for word in tokens_of(text)[:-1]]
    assert np.diff(offsets).tolist() == [len(tokens_of(text)) - 1 for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@pytest.mark.parametrize("rate", [0.05, 1, 8])
def test_sampled_table_counts_match_exact_distribution(rate):
    weights = np.zeros(8)
    for sizes in partitions(7):
        weights[len(sizes)] += math.prod(
            rate * math.prod(np.arange(1, size) - DISCOUNT) for size in sizes
        )
    frequencies = (
        np.bincount(drawn_tables(7, rate, 512, 100_000), minlength=8) / 100_000
    )
    assert frequencies == pytest.approx(weights / weights.sum(), abs=0.006)


@pytest.mark.parametrize("rate", [0.1, 5, 80, 1000, 100_000])
def test_saddle_point_approximation_is_close_to_exact_sampling(rate):
    exact, approx = (
        drawn_tables(600, rate, max_exact, 4000) for max_exact in (600, 512)
    )
    assert approx.mean() == pytest.approx(
        exact.mean(), rel=0.03
    ) and approx.std() == pytest.approx(exact.std(), rel=0.2)


def test_log_likelihood_peaks_at_true_strength():
    rng = np.random.default_rng(1)
    tables = np.ones(3000, np.int64)
    for num_seated in range(1, 100):
        tables += rng.random(3000) < (16 + DISCOUNT * tables) / (16 + num_seated)
    likelihoods = seating.compute_strength_log_likelihoods(
        np.array([np.full(3000, 100), tables]), DISCOUNT, [1, 12, 16, 21, 900]
    )
    assert likelihoods.argmax() == 2


@pytest.mark.parametrize(
    ("order", "shard_tokens"),
    [(2, 10**6), (3, 60)],
    ids=["bigrams", "shared trigram contexts"],
)
def test_scores_match_reference_sampler(spark, order, shard_tokens):
    texts = generate_markov_texts(200)
    options = {
        "order": order,
        "strengths": [2],
        "burn_in": 5,
        "samples": 5,
        "shard_tokens": shard_tokens,
    }
    rows = (
        score_texts(make_documents_df(spark, texts), F.col("doc_id") < 150, **options)
        .orderBy("doc_id")
        .collect()
    )
    scores = np.array([row.score for row in rows])
    expected = reference_scores(texts, 150, order, 2)
    for split in (slice(150), slice(150, None)):
        assert scores[split].sum() == pytest.approx(expected[split].sum(), rel=0.01)
    assert scores == pytest.approx(expected, rel=0.05, abs=0.15)
    assert scores[150:].sum() > sum(row.base_score for row in rows[150:])


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    contexts, words = np.indices((9, 6)).reshape(2, -1)
    full_mask = np.ones(54, bool)
    levels = [
        (full_mask, contexts * 0),
        (full_mask, contexts // 3),
        (full_mask, contexts),
    ]
    franchise, dishes = seating.build_franchise(contexts * 0, words, levels)
    counts = grouping.sum_by_index(
        dishes,
        rng.integers(0, 30, 54) * rng.integers(0, 2, 54) * (contexts > 0) * (words > 0),
    )
    prior = seating.PitmanYorPrior(
        DISCOUNT, [1, 2, 3], seating.compute_log_stirling_numbers(DISCOUNT)
    )
    customers = franchise.customers(counts, tables := franchise.first_tables(counts))
    sampled_weights = franchise.weights(
        customers,
        tables,
        totals := franchise.totals(customers, tables),
        1 / 6,
        prior,
        rng,
    )
    tables = franchise.reseated(
        counts,
        seating.sample_new_table_weights(totals, prior, rng),
        sampled_weights,
        prior,
        rng,
    )
    customers = franchise.customers(counts, tables)
    weights = franchise.weights(
        customers, tables, franchise.totals(customers, tables), 1 / 6, prior
    )
    assert tables.max() > 1 and np.bincount(contexts, weights[dishes]) == pytest.approx(
        1
    )


def test_handles_edge_cases_long_texts_and_column_collisions_regardless_of_partitioning(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, "A b", "a\x0bB", "a b", "É é unseen", "a b c " * 200_000]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 60, -(2**63)]
    docs = make_documents_df(spark, texts, ids).withColumns(
        {name: F.lit("mine") for name in ("id", "score", "learned")}
    )
    existing_paths = set(Path(get_shared_folder(spark)).glob("work-*"))
    train_filter = F.col("doc_id") != 60
    results = [
        score_texts(df, train_filter, burn_in=0, samples=1)
        for df in (docs, docs.repartition(5))
    ]
    rows, repartitioned_rows = (
        sorted(result.drop("base_score").collect(), key=str) for result in results
    )
    assert rows == repartitioned_rows and len(
        set(Path(get_shared_folder(spark)).glob("work-*")) - existing_paths
    ) == len(results)

    counts = Counter(
        token
        for doc_id, text in zip(ids, texts)
        if doc_id not in (None, 60)
        for token in tokens_of(text)
    )
    expected = [
        (
            doc_id,
            doc_id not in (None, 60),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        for doc_id, tokens in zip(ids, map(tokens_of, texts))
    ]
    assert sorted(((*row[:4], row.train_tokens) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert len({row.score for row in rows if row.doc_id in (50, None)}) == 1
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in rows)


@pytest.mark.parametrize(
    "texts", [[], ["a b", None]], ids=["no rows", "nothing learned"]
)
def test_scores_are_zero_without_training_data(spark, texts):
    scores = score_texts(
        make_documents_df(spark, texts), F.lit(False), burn_in=0, samples=1
    )
    assert scores.select(
        "n_known", "train_tokens", "base_score", "score"
    ).collect() == [(0, 0, 0, 0)] * len(texts)


def test_query_matches_reference_sql_and_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    result = queries.score_with_language_model(spark, sample_dir)
    assert_same_rows(
        result.drop("score", "perplexity").toArrow(),
        run_duckdb(queries.UNIGRAM_SCORES_SQL, sample_dir),
    )
    assert (
        result.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )
