"""Exact Jaccard similarity self-join over a bounded number of sets, using an R-tree of their count vectors.

Tokens are hashed into buckets, and each set is represented by its token count per bucket. The overlap of two sets is
at most the sum of the element-wise minima of their vectors, and the same sum over the upper corners of two bounding
boxes bounds every pair between them. See Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using
Tree Structure Indexes" (2017).
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LEAF_SIZE = 16
# About one hash bucket per token keeps the upper bound close to the true overlap.
_MIN_GROUPS, _MAX_GROUPS = 16, 8192


class _TreeNode(NamedTuple):
    """An R-tree node. The bounding box's lower corner is not stored because the overlap bound never uses it."""

    members: np.ndarray
    upper: np.ndarray
    smallest: int
    largest: int
    children: tuple


class CountVectorTree:
    """An index over sorted arrays of distinct 64-bit hashes, with a Jaccard similarity threshold of ``percent``."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int) -> None:
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(tokens) for tokens in sets])
        num_buckets = min(
            max(1 << (int(self.sizes.sum()) // len(sets)).bit_length(), _MIN_GROUPS),
            _MAX_GROUPS,
        )
        points = np.array(
            [
                np.bincount(
                    tokens.view(np.int64) & num_buckets - 1, minlength=num_buckets
                )
                for tokens in sets
            ]
        )
        self.points = points.astype(np.min_scalar_type(points.max()))
        self.root = self._load(np.arange(len(sets)))
        self.verified = 0

    def merge_labels(self, labels: np.ndarray) -> None:
        """Update ``labels`` in place to the minimum of each component connected by similar pairs or equal labels.

        Pairs and subtrees that are already connected are skipped, so n duplicates need only n - 1 verifications.
        """

        def are_connected(left: _TreeNode, right: _TreeNode) -> bool:
            label = labels[left.members[0]]
            return (labels[right.members] == label).all() and (
                labels[left.members] == label
            ).all()

        for i, j in self.surviving_pairs(skip=are_connected):
            if labels[i] != labels[j] and self.is_similar(i, j):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels[labels == max_label] = min_label

    def surviving_pairs(
        self, skip: Callable[[_TreeNode, _TreeNode], bool] = lambda *_: False
    ) -> Iterator[tuple[int, int]]:
        """Self-join the tree from the root and yield each candidate pair not pruned by the overlap bound, once."""
        stack = [(self.root, self.root)]
        while stack:
            left, right = stack.pop()
            if skip(left, right):
                continue
            max_overlap = min(
                int(np.minimum(left.upper, right.upper).sum()),
                left.largest,
                right.largest,
            )
            if not self._enough(max_overlap, left.smallest + right.smallest):
                continue
            if left is right and left.children:
                # LIFO order: each child is self-joined before it is joined with its sibling.
                stack += [left.children, *((child, child) for child in left.children)]
            elif left.children or right.children:
                stack += itertools.product(
                    left.children or [left], right.children or [right]
                )
            else:
                yield from self._surviving_in_leaves(left, right)

    def is_similar(self, left_index: int, right_index: int) -> bool:
        """Check whether the exact Jaccard similarity of two sets meets the threshold."""
        self.verified += 1
        merged = np.concatenate([self.sets[left_index], self.sets[right_index]])
        merged.sort(kind="stable")
        return len(merged) > 0 and self._enough(
            np.count_nonzero(merged[1:] == merged[:-1]), len(merged)
        )

    def _surviving_in_leaves(
        self, left: _TreeNode, right: _TreeNode
    ) -> Iterator[tuple[int, int]]:
        bounds = np.minimum(
            self.points[left.members, None], self.points[right.members]
        ).sum(axis=2, dtype=np.int64)
        is_candidate = self._enough(
            bounds, self.sizes[left.members, None] + self.sizes[right.members]
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        return zip(left.members[rows].tolist(), right.members[columns].tolist())

    def _enough(self, overlap, total_size):
        return 100 * overlap >= self.percent * (total_size - overlap)

    def _load(self, members: np.ndarray) -> _TreeNode:
        """Bulk-load top-down: split by set size while size alone can prune pairs, then on the highest-variance axis."""
        points = self.points[members]
        sizes = self.sizes[members]
        upper = points.max(axis=0)
        min_size = int(sizes.min())
        max_size = int(sizes.max())
        children = ()
        if len(members) > _LEAF_SIZE:
            split_by_size = 100 * min_size < self.percent * max_size
            order = np.argsort(
                sizes
                if split_by_size
                else points[:, points.var(axis=0, dtype=np.float32).argmax()]
            )
            children = tuple(
                self._load(members[half]) for half in np.array_split(order, 2)
            )
        return _TreeNode(members, upper, min_size, max_size, children)
