"""A BPE merge list as a streaming transducer from bytes to token ids.

Later input can change earlier tokens only through a chain of merges of increasing rank, each of which reaches one
token further back. The longest such chain in the list is a sufficient lookahead: a token that ends at least that far
before the last byte read is final. A word of any length can therefore be encoded with a fixed-size window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from starloom.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

# Byte-level vocabularies map printable bytes to themselves, and the rest to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
]
BYTE_SYMBOLS = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]

_NO_MERGE = np.iinfo(np.int32).max


def sufficient_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return an upper bound on the number of bytes after a token that can still change it.

    Raises ``ValueError`` unless every merged token is produced by exactly one merge, which precedes all that use it.
    """
    token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    lengths: dict[str, int] = {}
    left_parts: dict[str, str] = {}
    # For each token, the maximum distance from the end of the bytes read at which unread input can still affect it.
    lookaheads: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if (
            token_ranks[left + right] != rank
            or max(token_ranks.get(left, -1), token_ranks.get(right, -1)) >= rank
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} is out of order, so no lookahead is sufficient"
            )
        right_lookahead, prefix = 0, right
        while prefix is not None:
            right_lookahead = max(right_lookahead, lookaheads.get(prefix, 0))
            prefix = left_parts.get(prefix)
        lookaheads[left] = max(
            lookaheads.get(left, 0), lengths.get(left, 1) + right_lookahead
        )
        lengths[left + right], left_parts[left + right] = (
            lengths.get(left, 1) + lengths.get(right, 1),
            left,
        )
    return max(lookaheads.values(), default=0)


class MergeTransducer:
    """Vectorized BPE encoder that processes a batch of words, at most ``window`` bytes of each at a time."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[tuple[str, str]],
        word_suffix: str = "",
    ):
        self.lookahead = sufficient_lookahead(merges)
        self.window = 4 * self.lookahead + max(map(len, vocabulary)) + 1
        self._inner_ids = np.array(
            [vocabulary[symbol] for symbol in BYTE_SYMBOLS], np.int32
        )
        self._final_ids = np.array(
            [vocabulary[symbol + word_suffix] for symbol in BYTE_SYMBOLS], np.int32
        )
        self._pairs = pd.Index(
            [
                vocabulary[left] * 0x9E3779B1 + vocabulary[right]
                for left, right in merges
            ],
            "int64",
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode the non-empty words between the offsets. Return the id of the token starting at each byte, or -1."""
        token_ids = np.full(len(data), -1, np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        while len(starts):
            lengths = np.minimum(ends - starts, self.window)
            positions = concat_ranges(starts, lengths)
            bounds = lengths_to_offsets(lengths)
            finished = starts + lengths == ends
            word_ids = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
            symbols = self._inner_ids[data[positions]]
            symbols[bounds[1:][finished] - 1] = self._final_ids[
                data[ends[finished] - 1]
            ]
            tokens = self._merge(symbols, word_ids)
            is_safe_boundary = (tokens >= 0) & (
                positions <= (starts + lengths - self.lookahead)[word_ids]
            )
            next_starts = np.where(
                finished,
                ends,
                np.maximum.reduceat(positions * is_safe_boundary, bounds[:-1]),
            )
            is_stable = positions < next_starts[word_ids]
            token_ids[positions[is_stable]] = tokens[is_stable]
            starts = next_starts[~finished]
            ends = ends[~finished]
        return token_ids

    def _merge(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Apply each word's lowest-ranked merge, leftmost first, until none remain.

        Returns each token id at the position of its first symbol, and -1 elsewhere.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, word_ids, positions)
        while len(symbols):
            word_starts = find_run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_MERGE
            tokens[positions[~is_active]] = symbols[~is_active]
            indices = np.flatnonzero(is_active & (ranks == min_ranks))
            run_lengths = np.diff(
                find_run_starts(indices - np.arange(len(indices))), append=len(indices)
            )
            indices = indices[concat_ranges(0, run_lengths) % 2 == 0]
            symbols[indices], ranks[indices], is_active[indices + 1] = (
                self._merged_ids[ranks[indices]],
                -1,
                False,
            )
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            positions = positions[active]
            ranks = ranks[active]
            merged = np.flatnonzero(ranks < 0)
            changed = np.r_[merged, merged[merged > 0] - 1]
            ranks[changed] = self._ranks(symbols, word_ids, changed)
        return tokens

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(
            symbols[indices] * np.int64(0x9E3779B1) + symbols[next_indices]
        )
        return np.where(
            (ranks >= 0)
            & (indices < next_indices)
            & (word_ids[indices] == word_ids[next_indices]),
            ranks,
            _NO_MERGE,
        ).astype(np.int32)
