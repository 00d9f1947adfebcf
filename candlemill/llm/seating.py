"""Chinese restaurant franchise representation of a hierarchical Pitman-Yor model, with a vectorized Gibbs sweep.

Each context is a restaurant, each word a dish, and each occurrence a customer at one of the dish's tables. Every table
adds a customer to the parent restaurant, whose context is one word shorter (Teh, "A Hierarchical Bayesian Language
Model based on Pitman-Yor Processes", 2006). Predictions depend on the seating only through each dish's table count, so
those counts are the sampler state. Given the parent's weight for a dish and one auxiliary gamma variable per
restaurant, dishes are independent: c customers occupy t tables with probability proportional to S(c, t) * rate ** t,
where S is the generalized Stirling number.

Two sampling steps are close approximations. A parent's weight is drawn from a beta distribution that matches its
posterior mean, and dishes with more than ``MAX_EXACT_CUSTOMERS`` customers use a saddle-point approximation of S.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np

from candlemill.llm.batches import lengths_to_offsets
from candlemill.llm.grouping import sum_by_index, factorize_rows
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_EXACT_CUSTOMERS = 512


class PitmanYorPrior(NamedTuple):
    """The discount, one strength per context length, and log S(c, t) at [c, t - 1] for that discount."""

    discount: float
    strengths: Sequence[float]
    log_stirling: np.ndarray


class Franchise(NamedTuple):
    """The dishes of a set of restaurants as flat arrays: placeholders for external parents first, then each level.

    ``bounds`` holds the start offset of each level and the end offset of the last. ``parents`` indexes into the same
    arrays, and ``restaurants`` holds each dish's restaurant id within its level.
    """

    bounds: np.ndarray
    parents: np.ndarray
    restaurants: np.ndarray

    @property
    def levels(self) -> list[slice]:
        return list(map(slice, self.bounds, self.bounds[1:]))

    def customers(self, direct_counts: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return each dish's customer count: its direct count from the text plus one per child table."""
        return direct_counts + sum_by_index(self.parents, tables, len(direct_counts))

    def first_tables(self, direct_counts: np.ndarray) -> np.ndarray:
        """Return the initial table counts: one per non-empty dish, which is equivalent to Kneser-Ney smoothing."""
        return self._seated(
            direct_counts, lambda _, customers: np.minimum(customers, 1)
        )

    def can_move(self, direct_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the dishes with multiple occurrences in their subtree, and their placeholders.

        All other dishes have a fixed table count of zero or one.
        """
        active = self._seated(direct_counts, lambda _, customers: customers) > 1
        active[self.parents[active]] = True
        return active

    def restricted(self, mask: np.ndarray) -> Franchise:
        """Filter to the dishes in ``mask``, which must also include their parents. Restaurant ids are preserved."""
        new_indices = lengths_to_offsets(mask)
        return Franchise(
            new_indices[self.bounds],
            new_indices[self.parents[mask]],
            self.restaurants[mask],
        )

    def totals(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        singletons: Sequence[np.ndarray] = (),
    ) -> list[np.ndarray]:
        """Sum customers and tables by restaurant into two rows per level, adding any excluded ``singletons``."""
        totals = []
        for dishes, fixed in itertools.zip_longest(self.levels, singletons):
            size, restaurants = 0 if fixed is None else len(fixed), self.restaurants[
                dishes
            ]
            sums = np.array(
                [
                    sum_by_index(restaurants, counts[dishes], size)
                    for counts in (customers, tables)
                ]
            )
            totals.append(sums if fixed is None else sums + fixed)
        return totals

    def weights(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        totals: Sequence[np.ndarray],
        placeholder_weights: np.ndarray | float,
        prior: PitmanYorPrior,
        rng: np.random.Generator | None = None,
    ) -> np.ndarray:
        """Compute each dish's predictive probability from ``placeholder_weights``, or sample it if ``rng`` is given.

        Only the first ``len(totals)`` levels are computed.
        """
        weights = np.empty(self.bounds[len(totals)])
        weights[: self.bounds[0]] = placeholder_weights
        for dishes, level_totals, strength in zip(self.levels, totals, prior.strengths):
            total_customers, total_tables = level_totals.take(
                self.restaurants[dishes], axis=1
            )
            backoff = (strength + prior.discount * total_tables) * weights[
                self.parents[dishes]
            ]
            mass = customers[dishes] - prior.discount * tables[dishes] + backoff
            total_mass = strength + total_customers
            weights[dishes] = (
                rng.beta(_clip_to_positive(mass), _clip_to_positive(total_mass - mass))
                if rng
                else mass / total_mass
            )
        return _clip_to_positive(weights)

    def reseated(
        self,
        direct_counts: np.ndarray,
        new_table_weights: list[np.ndarray],
        weights: np.ndarray,
        prior: PitmanYorPrior,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample all table counts, given the sampled ``new_table_weights`` and parent ``weights``."""

        def sample_level(level: int, customers: np.ndarray) -> np.ndarray:
            tables = np.minimum(customers, 1)
            resample_indices = np.flatnonzero(customers > 1)
            dishes = self.bounds[level] + resample_indices
            rates = (
                new_table_weights[level][self.restaurants[dishes]]
                * weights[self.parents[dishes]]
            )
            tables[resample_indices] = sample_table_counts(
                customers[resample_indices], _clip_to_positive(rates), prior, rng
            )
            return tables

        return self._seated(direct_counts, sample_level)

    def handed_down(self, placeholder_values: np.ndarray) -> np.ndarray:
        """Propagate each placeholder's value to all of its descendant dishes."""
        values = np.resize(placeholder_values, len(self.parents))
        for dishes in self.levels:
            values[dishes] = values[self.parents[dishes]]
        return values

    def _seated(
        self,
        direct_counts: np.ndarray,
        assign_tables: Callable[[int, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Compute table counts by applying ``assign_tables`` to each level's customer counts.

        Longer contexts are processed first because their tables add customers to the parent levels.
        """
        customers = direct_counts.copy()
        tables = np.zeros_like(direct_counts)
        for level, dishes in reversed(list(enumerate(self.levels))):
            tables[dishes] = assign_tables(level, customers[dishes])
            np.add.at(customers, self.parents[dishes], tables[dishes])
        return tables


def build_franchise(
    placeholders: np.ndarray,
    words: np.ndarray,
    levels: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[Franchise, np.ndarray]:
    """Build a franchise from n-grams and return it with the index of each n-gram's deepest dish.

    ``placeholders`` and ``words`` hold each n-gram's root placeholder and last word. Each item in ``levels`` is a mask
    of the n-grams that have a restaurant at that level, paired with those restaurants' ids.
    """
    ngram_dishes = placeholders.copy()
    bounds = [placeholders.max() + 1]
    parents = [np.zeros(bounds[0], np.int64)]
    restaurants = [np.zeros(bounds[0], np.int64)]
    for mask, level_restaurants in levels:
        dishes, unique_indices = factorize_rows(level_restaurants, words[mask])
        parents.append(ngram_dishes[mask][unique_indices])
        restaurants.append(level_restaurants[unique_indices])
        ngram_dishes[mask] = bounds[-1] + dishes
        bounds.append(bounds[-1] + len(unique_indices))
    return (
        Franchise(
            np.array(bounds), np.concatenate(parents), np.concatenate(restaurants)
        ),
        ngram_dishes,
    )


def compute_log_stirling_numbers(
    discount: float, max_customers: int = MAX_EXACT_CUSTOMERS
) -> np.ndarray:
    """Return log S(c, t) at [c, t - 1], where S is the total weight of all seatings of c customers at t tables."""
    log_stirling = np.full((max_customers + 1, max_customers), -np.inf)
    log_stirling[1, 0] = 0
    for c in range(1, max_customers):
        log_stirling[c + 1, :c] = log_stirling[c, :c] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_stirling[c + 1, 1:] = np.logaddexp(
            log_stirling[c + 1, 1:], log_stirling[c, :-1]
        )
    return log_stirling


def sample_new_table_weights(
    totals: Sequence[np.ndarray], prior: PitmanYorPrior, rng: np.random.Generator
) -> list[np.ndarray]:
    """Sample each restaurant's gamma variable. Its mean is the usual new-table weight, strength + discount * tables."""
    shapes = (
        strength / prior.discount + tables
        for (_, tables), strength in zip(totals, prior.strengths)
    )
    return [rng.gamma(shape, prior.discount) for shape in shapes]


def sample_table_counts(
    customers: np.ndarray,
    rates: np.ndarray,
    prior: PitmanYorPrior,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count in a Gibbs step that reassigns all of its customers at once."""
    tables = np.minimum(customers, 1)
    max_exact = prior.log_stirling.shape[1]
    pending = np.flatnonzero(customers > 1)
    for width in (
        min(2 << power, max_exact) for power in range((max_exact - 1).bit_length())
    ):
        dishes = pending[customers[pending] <= width]
        pending = pending[customers[pending] > width]
        log_weights = prior.log_stirling[customers[dishes], :width] + np.outer(
            np.log(rates[dishes]), np.arange(width)
        )
        cum_weights = np.exp(
            log_weights - log_weights.max(axis=1, keepdims=True)
        ).cumsum(axis=1)
        tables[dishes] += (
            cum_weights < rng.random((len(dishes), 1)) * cum_weights[:, -1:]
        ).sum(axis=1)
    extra_customers = customers[pending] - 1
    mean_extra_tables = np.minimum(
        _estimate_additional_tables(extra_customers, rates[pending], prior.discount),
        extra_customers,
    )
    tables[pending] += rng.binomial(
        extra_customers, mean_extra_tables / extra_customers
    )
    return tables


def compute_strength_log_likelihoods(
    totals: np.ndarray, discount: float, strengths: Sequence[float]
) -> np.ndarray:
    """Return the log-likelihood of each strength given the restaurant totals, up to a shared additive constant."""

    def sum_log_rising_factorials(bases: np.ndarray, counts: np.ndarray) -> np.ndarray:
        unique_counts, frequencies = np.unique(counts[counts > 0], return_counts=True)
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        return (
            log_gamma(bases[:, None] + unique_counts) - log_gamma(bases[:, None] + 1)
        ) @ frequencies

    customers, tables = totals
    return sum_log_rising_factorials(
        np.divide(strengths, discount), tables
    ) - sum_log_rising_factorials(np.array(strengths), customers)


def _estimate_additional_tables(
    extra_customers: np.ndarray, rates: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate the mean number of tables added by the customers after the first, for large customer counts.

    The saddle point ``1 - gap`` is found by bisection.
    """
    low = np.full(len(extra_customers), -60.0)
    high = np.zeros(len(extra_customers))
    for _ in range(40):
        middle = (low + high) / 2
        gap = np.exp(middle)
        exceeds_target = (1 - gap) / gap * (
            rates * gap**discount + 1 - discount
        ) > extra_customers
        low = np.where(exceeds_target, middle, low)
        high = np.where(exceeds_target, high, middle)
    return rates * -np.expm1(discount * high) / discount


def _clip_to_positive(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 1e-300)
