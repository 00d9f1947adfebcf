"""Exact token counts and ids for a byte-level BPE tokenizer, with a fast path for whole tokens.

Before any text is read, the BPE merges are applied once to every vocabulary entry to find those that encode to a
single token. Tasks pre-tokenize their texts, count these whole tokens by lookup, and merge only the remaining
pre-tokens, deduplicated within each slice. No shuffle is required.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, normalizers

from candlemill.llm.batches import (
    with_arrow_columns,
    to_binary_array,
    lengths_to_offsets,
    broadcast,
    byte_view,
    concat_ranges,
    run_start_mask,
    text_or_empty,
)
from candlemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Character classes and contractions from the byte-level pre-tokenizer regex.
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Vectorized merging takes one pass per merge, so longer pre-tokens fall back to the tokenizer's priority queue.
_MAX_STEPPED_BYTES = 48


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``n_pretokens`` and ``n_whole`` (pre-tokens that needed no merging).

    ``n_tokens`` matches the ``tokenizers`` library's count for the full text without adding special tokens; a special
    token within a text counts as one. Null and empty texts count as 0. Duplicate rows are counted separately, and
    existing columns with the output names are overwritten. Empty input returns no rows. Very long texts are not
    chunked and need about 20x their size in memory. The tokenizer file is read only on the driver.
    """
    encoder = broadcast(docs_df.sparkSession, load_encoder(tokenizer_path))
    schema = "n_bytes long, n_tokens long, n_pretokens long, n_whole long"
    return with_arrow_columns(
        docs_df,
        [text_or_empty(text_column)],
        lambda texts: encoder.value.count(texts),
        schema,
    )


@functools.cache
def load_encoder(tokenizer_path: str) -> FastPathEncoder:
    """Load a ``tokenizers`` JSON file and precompute its whole tokens. Reject anything but plain byte-level BPE."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return FastPathEncoder(tokenizer, config)


class FastPathEncoder:
    """Encoder that produces the same ids as its tokenizer. It is about the size of the vocabulary, a few megabytes."""

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.model = tokenizer.model
        self.alphabet = _build_byte_alphabet()
        self.byte_ids = np.array([vocabulary[char] for char in self.alphabet], np.int32)
        self.merge_pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self.merge_results = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self.special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or rb"(?!)"
        )
        self.ascii_classes = (
            _classify_code_points(np.arange(128)).tobytes().ljust(256, b"\0")
        )

        char_to_byte = {char: byte for byte, char in enumerate(self.alphabet)}
        tokens = pa.array(
            [bytes(map(char_to_byte.get, token)) for token in vocabulary],
            pa.large_binary(),
        )
        encoded = self.merge(tokens)
        is_whole = pc.equal(encoded.value_lengths(), 1)
        self.whole_tokens = pa.concat_arrays(
            [pa.array(special_tokens, pa.large_binary()), tokens.filter(is_whole)]
        )
        self.whole_ids = np.array(
            [*special_tokens.values(), *encoded.filter(is_whole).flatten().to_numpy()],
            np.int32,
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return per-text counts of bytes, tokens, pre-tokens and pre-tokens that are whole tokens."""
        pretokens, offsets = self.split(texts)
        is_whole = pc.is_in(pretokens.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        lengths = np.ones(len(is_whole), np.int64)
        lengths[~is_whole] = self.merge(
            pretokens.dictionary.filter(~is_whole)
        ).value_lengths()
        codes = pretokens.indices.to_numpy()
        n_tokens, n_whole = (
            np.diff(lengths_to_offsets(values[codes])[offsets])
            for values in (lengths, is_whole)
        )
        return pc.binary_length(texts).to_numpy(), n_tokens, np.diff(offsets), n_whole

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with per-text offsets."""
        pretokens, offsets = self.split(texts)
        starts = (
            pc.index_in(pretokens.dictionary, self.whole_tokens)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        needs_merge = starts < 0
        merged = self.merge(pretokens.dictionary.filter(needs_merge))
        lengths = np.ones(len(starts), np.int64)
        lengths[needs_merge] = merged.value_lengths()
        starts[needs_merge] = len(self.whole_ids) + merged.offsets.to_numpy()[:-1]
        codes = pretokens.indices.to_numpy()
        ids = np.concatenate([self.whole_ids, merged.values.to_numpy()])[
            concat_ranges(starts[codes], lengths[codes])
        ]
        return ids, lengths_to_offsets(lengths[codes])[offsets]

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts with per-text offsets.

        A pre-token is a special token, a contraction, or a run of one character class. The last whitespace character
        before other text becomes its own pre-token, unless it is a space, which is prefixed to the next pre-token.
        """
        raw, text_offsets = byte_view(texts)
        data = np.frombuffer(raw, np.uint8)
        classes = self._byte_classes(raw)
        bounds = text_offsets.tolist()
        special_spans = [
            m.span()
            for span in zip(bounds, bounds[1:])
            for m in self.special.finditer(raw, *span)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[
            bounds + [offset for span in special_spans for offset in span]
        ] = True

        is_start = is_hard_boundary.copy()
        is_start[:-1] |= run_start_mask(classes)
        after_space = (
            np.flatnonzero(
                (classes[:-1] == _SPACE)
                & (classes[1:] != _SPACE)
                & ~is_hard_boundary[1:-1]
            )
            + 1
        )
        last_space = after_space - 1
        for _ in range(2):
            last_space -= data[last_space] & 0xC0 == 0x80
        is_start[last_space] = True
        is_start[after_space[data[last_space] == 0x20]] = False
        for m in _CONTRACTION.finditer(raw):
            start, end = m.span()
            if is_start[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
            ):
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        offsets = np.flatnonzero(is_start)
        return to_binary_array(raw, offsets).dictionary_encode(), np.searchsorted(
            offsets, text_offsets
        )

    def merge(self, pretokens: pa.Array) -> pa.LargeListArray:
        """Apply all BPE merges and return the token ids of each pre-token."""
        is_long = pc.binary_length(pretokens).to_numpy() > _MAX_STEPPED_BYTES
        long_words = (
            word.decode("latin-1").translate(self.alphabet)
            for word in pretokens.filter(is_long).to_pylist()
        )
        long_ids = [
            [token.id for token in self.model.tokenize(word)] for word in long_words
        ]
        short_ids, order = self._merge_in_step(pretokens.filter(~is_long))
        indices = np.empty(len(pretokens), np.int64)
        indices[
            np.concatenate([np.flatnonzero(~is_long)[order], np.flatnonzero(is_long)])
        ] = np.arange(len(indices))
        return pa.concat_arrays([short_ids, pa.array(long_ids, short_ids.type)]).take(
            indices
        )

    def _merge_in_step(
        self, pretokens: pa.Array
    ) -> tuple[pa.LargeListArray, np.ndarray]:
        """Apply vectorized BPE merges, returning token id lists in completion order and their input indices.

        Pre-tokens of equal length form a matrix. Each row applies its lowest-rank merge and moves down one width.
        """
        raw, offsets = byte_view(pretokens)
        symbols = self.byte_ids[np.frombuffer(raw, np.uint8)]
        lengths = np.diff(offsets)
        max_length = int(lengths.max(initial=1))
        indices, rows = np.empty(0, np.int64), np.empty((0, max_length), np.int32)
        finished = []
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            indices = np.concatenate([indices, new_indices])
            rows = np.concatenate(
                [rows, symbols[offsets[new_indices, None] + np.arange(width)]]
            )
            if width == 1:
                finished.append((indices, rows))
                break
            pairs = rows[:, :-1].astype(np.int64) << 32 | rows[:, 1:]
            ranks = self.merge_pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            merge_positions = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), merge_positions]
            can_merge = best_ranks >= 0
            finished.append((indices[~can_merge], rows[~can_merge]))
            indices, rows, merge_positions = (
                indices[can_merge],
                rows[can_merge],
                merge_positions[can_merge],
            )
            rows = np.where(
                np.arange(width - 1) < merge_positions[:, None],
                rows[:, :-1],
                rows[:, 1:],
            )
            rows[np.arange(len(rows)), merge_positions] = self.merge_results[
                best_ranks[can_merge]
            ]
        widths = np.concatenate(
            [np.full(len(rows), rows.shape[1]) for _, rows in finished]
        )
        ids = pa.LargeListArray.from_arrays(
            lengths_to_offsets(widths),
            np.concatenate([rows.ravel() for _, rows in finished]),
        )
        return ids, np.concatenate([indices for indices, _ in finished])

    def _byte_classes(self, raw: bytes) -> np.ndarray:
        """Label each UTF-8 byte with the class of the character it belongs to."""
        data = np.frombuffer(raw, np.uint8)
        classes = np.frombuffer(raw.translate(self.ascii_classes), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        codes, code_points = pd.factorize(
            _to_code_points(data[non_ascii].tobytes().decode())
        )
        classes[non_ascii] = _classify_code_points(code_points)[codes][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the tokenizer's own regex engine, so the results match its Unicode version."""
    text = "".join(map(chr, code_points.tolist()))
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]"), "").normalize_str(
            text
        )
        classes[np.isin(code_points, _to_code_points(matching_chars))] = char_class
    return classes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _build_byte_alphabet() -> str:
    """Build the vocabulary's byte-to-Unicode map: visible bytes map to themselves, the rest in order from U+0100."""
    substitutes = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(substitutes))
        for byte in range(256)
    )
