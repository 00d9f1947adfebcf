"""Marginalize over all subword segmentations of words using the forward algorithm."""

from __future__ import annotations

import base64
import codecs
import functools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.batches import byte_view, offsets_to_segment_ids, iter_slices
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum input size per lattice. A lattice can use on the order of 100x its input size in memory.
CHUNK_BYTES = 1 << 17
# Longer words are streamed in steps small enough that unscaled probabilities stay within float64 range.
_STEP_BYTES = 32
_STEPS_AT_ONCE = 512
# With the per-byte scaling factor below, probabilities over this many bytes stay well within float64 range.
# Only longer segments need log-space arithmetic, which is much slower.
_SHORT_BYTES = 64
_SCALE_PER_BYTE = 1000.0


class PieceTrie:
    """Byte trie of vocabulary pieces for vectorized prefix matching at many start positions."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        self.scales = _SCALE_PER_BYTE ** np.minimum(
            [len(piece) for piece in pieces], _SHORT_BYTES
        )
        self.edges = pd.Index(list(edges), np.int64)
        self.piece_at = np.full(len(edges) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (starts, length, piece ids) for all matches within each range of ``data``, shortest first."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self.edges.get_indexer(nodes << 8 | data[starts + length]) + 1
            length = length + 1
            piece_ids = self.piece_at[nodes]
            yield starts[piece_ids >= 0], length, piece_ids[piece_ids >= 0]
            is_active = (nodes > 0) & ~is_boundary[starts + length]
            starts = starts[is_active]
            nodes = nodes[is_active]


@functools.cache
def load_pieces(vocabulary_path: str) -> PieceTrie:
    """Load a ``.tiktoken`` vocabulary, adding all single bytes as a fallback so any text can be segmented."""
    with open(vocabulary_path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    return PieceTrie(sorted((pieces | {bytes([byte]) for byte in range(256)}) - {b""}))


class SegmentationLattice:
    """Lattice of all segmentations of a batch of words, lowercased and space-prefixed to match the vocabulary.

    Each word is split into segments at byte boundaries that no piece spans. Every segmentation splits there, so the
    word's likelihood is exactly the product of its segments' likelihoods. Each segment has a node before each byte
    plus a final node, and each arc represents a piece between two nodes.
    """

    def __init__(self, words: pa.Array, pieces: PieceTrie) -> None:
        raw, bounds = byte_view(pc.utf8_lower(words.cast(pa.large_string())))
        data = np.insert(np.frombuffer(raw, np.uint8), bounds[:-1], 0x20)
        bounds = bounds + np.arange(len(bounds))
        occurrences = list(pieces.occurrences(data, bounds))
        positions = np.arange(len(data))
        max_ends = positions + 1
        for starts, length, _ in occurrences:
            max_ends[starts] = starts + length
        split_points = np.append(
            0, np.flatnonzero(np.maximum.accumulate(max_ends) == positions + 1) + 1
        )

        self.pieces, self.word_count = pieces, len(words)
        self.word = offsets_to_segment_ids(bounds)[split_points[:-1]]
        self.lengths = np.diff(split_points)
        self.is_short = self.lengths <= _SHORT_BYTES
        self.last = np.cumsum(self.lengths + 1) - 1
        self.first = self.last - self.lengths
        self.node_count = len(data) + len(self.lengths)

        # Bucket (source nodes, length, piece ids) by offset within the segment. Long segments share the last bucket.
        arcs_by_offset: list[list[tuple[np.ndarray, int, np.ndarray]]] = [
            [] for _ in range(_SHORT_BYTES + 1)
        ]
        seg_ids = offsets_to_segment_ids(split_points)
        offsets = np.where(
            self.is_short[seg_ids], positions - split_points[seg_ids], _SHORT_BYTES
        ).astype(np.uint8)
        for starts, length, piece_ids in occurrences:
            sources, order = starts + seg_ids[starts], np.argsort(
                offsets[starts], kind="stable"
            )
            for groups, indices in zip(
                arcs_by_offset, np.split(order, np.cumsum(np.bincount(offsets[starts])))
            ):
                if len(indices):
                    groups.append((sources[indices], length, piece_ids[indices]))
        # Both arc collections are topologically sorted: a node's incoming arcs precede its outgoing arcs.
        self.arcs = [group for groups in arcs_by_offset[:-1] for group in groups]
        arc_arrays = (
            np.stack([sources, sources + length, ids])
            for sources, length, ids in arcs_by_offset[-1]
        )
        long_arcs = np.hstack([np.empty((3, 0), np.int32), *arc_arrays], dtype=np.int32)
        self.long_arcs = long_arcs[:, np.argsort(long_arcs[0], kind="stable")]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all segmentations."""
        sources, targets, pieces = self.long_arcs
        log_probs = self._log_sums(
            self.first, sources, targets, np.log(probabilities[pieces], dtype=float)
        )[self.last]
        scaled_probs = self._forward(probabilities * self.pieces.scales)[
            self.last[self.is_short]
        ]
        log_probs[self.is_short] = np.log(scaled_probs) - self.lengths[
            self.is_short
        ] * np.log(_SCALE_PER_BYTE)
        return np.bincount(self.word, log_probs, self.word_count)

    def expected_uses(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece using the forward-backward algorithm."""
        weights = probabilities * self.pieces.scales
        final_nodes = self.last[self.is_short]
        forward = self._forward(weights)
        backward = np.zeros(self.node_count)
        backward[final_nodes] = (
            word_counts[self.word[self.is_short]] / forward[final_nodes]
        )
        expected_counts = np.zeros(self.pieces.size)
        for sources, length, pieces in reversed(self.arcs):
            weighted_backward = weights[pieces] * backward[sources + length]
            backward[sources] += weighted_backward
            np.add.at(expected_counts, pieces, forward[sources] * weighted_backward)
        return expected_counts + self._uses_in_long_stretches(
            probabilities, word_counts
        )

    def _uses_in_long_stretches(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        sources, targets, pieces = self.long_arcs
        log_weights = np.log(probabilities[pieces], dtype=float)
        seg_ids = np.searchsorted(self.last, sources)
        forward = self._log_sums(self.first, sources, targets, log_weights)
        backward = self._log_sums(
            self.last, targets[::-1], sources[::-1], log_weights[::-1]
        )
        posteriors = np.exp(
            forward[sources]
            + log_weights
            + backward[targets]
            - forward[self.last[seg_ids]]
        )
        return np.bincount(
            pieces, posteriors * word_counts[self.word[seg_ids]], self.pieces.size
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of all paths to each node, vectorized across the short segments."""
        forward = np.zeros(self.node_count)
        forward[self.first] = 1
        for sources, length, pieces in self.arcs:
            forward[length:][sources] += forward[sources] * weights.take(pieces)
        return forward

    def _log_sums(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Sum the weights of all paths to each node of the long segments in log space, one arc at a time."""
        log_sums = np.full(self.node_count, -np.inf)
        log_sums[start_nodes] = 0
        sums_view = memoryview(log_sums)
        for source, target, log_weight in zip(
            *map(memoryview, (sources, targets, log_weights))
        ):
            old = sums_view[target]
            new = sums_view[source] + log_weight
            sums_view[target] = (old if old > new else new) + math.log1p(
                math.exp(-abs(old - new))
            )
        return log_sums


def compute_word_log_likelihoods(
    words: pa.Array, pieces: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Compute each word's log-likelihood under each row of piece ``probabilities``, in bounded memory."""
    scores = np.empty((len(probabilities), len(words)))
    for chunk in iter_slices(words, len(words), CHUNK_BYTES):
        if len(word := words[chunk.start].as_buffer()) > CHUNK_BYTES:
            scores[:, chunk.start] = compute_streaming_log_likelihoods(
                word, pieces, probabilities
            )
        else:
            lattice = SegmentationLattice(words[chunk], pieces)
            scores[:, chunk] = [lattice.log_likelihoods(row) for row in probabilities]
    return scores


def compute_streaming_log_likelihoods(
    word: pa.Buffer, pieces: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Compute log-likelihoods for one word of any length, keeping only the forward sums within one piece length.

    Each step of a few bytes applies a small transition matrix to those sums. The matrices are built in batches.
    """
    forward = np.ones((len(probabilities), 1))
    log_scales = np.zeros(len(probabilities))
    for window, size in _iter_byte_windows(
        word, _STEP_BYTES * _STEPS_AT_ONCE, pieces.longest - 1
    ):
        matches = pieces.occurrences(window, np.array([0, len(window)]))
        arcs = [
            (starts[starts < size], length, ids[starts < size])
            for starts, length, ids in matches
            if len(ids)
        ]
        forward = np.pad(forward, [(0, 0), (0, max(arcs[-1][1] - forward.shape[1], 0))])
        for row, probs in enumerate(probabilities):
            matrix, log_scale = _multiply_with_scaling(
                _build_transition_matrices(arcs, probs, size, reach=forward.shape[1])
            )
            sums = matrix @ forward[row]
            forward[row] = sums / sums.max()
            log_scales[row] += log_scale + math.log(sums.max())
    return log_scales + np.log(forward[:, 0])


def iter_text_chunks(data: pa.Buffer, size: int) -> Iterator[str]:
    """Decode UTF-8 data in chunks of about ``size`` bytes without splitting multibyte characters."""
    return codecs.iterdecode(
        (
            data[start : start + size].to_pybytes()
            for start in range(0, len(data), size)
        ),
        "utf-8",
    )


def _iter_byte_windows(
    word: pa.Buffer, size: int, overlap: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (window including ``overlap`` trailing bytes, size without them) for a lowercased, space-prefixed word."""
    buffer = b" "
    for chunk in iter_text_chunks(word, size):
        buffer += pc.utf8_lower(chunk).as_buffer().to_pybytes()
        while len(buffer) >= size + overlap:
            yield np.frombuffer(buffer[: size + overlap], np.uint8), size
            buffer = buffer[size:]
    for start in range(0, len(buffer), size):
        yield np.frombuffer(buffer[start:], np.uint8), min(size, len(buffer) - start)


def _build_transition_matrices(
    arcs: list[tuple], probabilities: np.ndarray, size: int, reach: int
) -> np.ndarray:
    """Build one matrix per step, mapping the forward sums at its first ``reach`` positions to the next step's."""
    num_steps = 1 << ((size - 1) // _STEP_BYTES).bit_length()
    weights = np.zeros((reach, num_steps * _STEP_BYTES))
    # Padding past the end of the word propagates the total unchanged.
    weights[0, size:] = 1
    for starts, length, piece_ids in arcs:
        weights[length - 1, starts] = probabilities[piece_ids]
    sums = np.zeros((_STEP_BYTES + reach, reach, num_steps))
    sums[np.diag_indices(reach)] = 1
    for offset in range(_STEP_BYTES):
        sums[offset + 1 : offset + 1 + reach] += (
            weights[:, None, offset::_STEP_BYTES].copy() * sums[offset]
        )
    return sums[_STEP_BYTES:].transpose(2, 0, 1)


def _multiply_with_scaling(matrices: np.ndarray) -> tuple[np.ndarray, float]:
    """Compose a power-of-two number of matrices in order, returning the rescaled product and its log scale factor."""
    log_scale = 0.0
    while len(matrices) > 1:
        scales = matrices.max(axis=(1, 2), keepdims=True)
        log_scale = log_scale + np.log(scales).sum()
        matrices = matrices / scales
        matrices = matrices[1::2] @ matrices[::2]
    return matrices[0], log_scale
