"""Bidirectional FM-index over a shard's words, with vectorised batch search (Lam et al., 2009).

Words are concatenated into one text with a delimiter on both sides of each word. A pattern is represented by a suffix
array interval in that text and an equal-sized interval in the reversed text. Keeping the two synchronised allows a
match to be extended in either direction.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cdcflow.llm import arrays

_END, _DELIMITER = 0, 1
_QUERY_BATCH_SIZE = 20_000


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel.

    Suffixes are first sorted by as many symbols as fit in one integer key. Prefix doubling then resolves the
    remaining ties, re-sorting only the tied suffixes.
    """
    bits = int(text.max()).bit_length()
    width = 1
    keys = text.astype(np.int64)
    while (extra := min(width, 62 // bits - width)) > 0:
        keys = keys << bits * extra | np.roll(keys, -width) >> bits * (width - extra)
        width = width + extra
    order = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied = np.arange(len(text))
    while len(tied):
        sort_idx = np.argsort(keys)
        order[tied] = order[tied[sort_idx]]
        runs = arrays.run_offsets(keys[sort_idx])
        run_lengths = np.diff(runs)
        ranks[order[tied]] = np.repeat(tied[runs[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = ranks[order[tied]] << 32 | ranks[order[tied] + width]
        width = 2 * width
    return order


class _PartialMatches(NamedTuple):
    """A batch of partial matches, each with a ``query`` id, its next text ``position`` and a suffix array interval.

    ``low`` and ``high`` bound the interval in the search direction; ``mirror`` is the lower bound in the opposite one.
    """

    query: np.ndarray
    position: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mirror: np.ndarray

    def take(self, rows: np.ndarray) -> _PartialMatches:
        return _PartialMatches(*(column[rows] for column in self))

    def turned(self, position: np.ndarray) -> _PartialMatches:
        """Return the same matches with the search direction reversed, resuming at ``position``."""
        return _PartialMatches(
            self.query,
            position,
            self.mirror,
            self.mirror + self.high - self.low,
            self.low,
        )

    @classmethod
    def joined(cls, parts: list[_PartialMatches]) -> _PartialMatches:
        return cls(*map(np.concatenate, zip(*parts, strict=True)))


class _DirectionalIndex:
    """Unidirectional FM-index. Stores the Burrows-Wheeler transform as a wavelet matrix to support any alphabet."""

    def __init__(self, text: np.ndarray, step: int):
        self.step = step
        self.order = build_suffix_array(text).astype(np.int32)
        self._levels = []
        symbols = text[self.order - 1]
        for bit in reversed(range(int(text.max()).bit_length())):
            is_zero = (symbols >> bit) & 1 == 0
            rank0 = np.zeros(len(text) + 1, np.int32)
            np.cumsum(is_zero, out=rank0[1:])
            self._levels.append((bit, rank0))
            symbols = np.append(symbols.compress(is_zero), symbols.compress(~is_zero))
        run_starts = arrays.run_offsets(symbols)[:-1]
        self._shifts = arrays.sizes_to_offsets(np.bincount(text))
        self._shifts[symbols[run_starts]] -= run_starts

    def extend(self, matches: _PartialMatches, symbols: np.ndarray) -> _PartialMatches:
        """Extend each match by one symbol. The mirror interval skips occurrences extended by a smaller symbol."""
        query, position, low, high, mirror = matches
        for bit, rank0 in self._levels:
            is_one = (symbols >> bit) & 1 == 1
            low_rank = rank0[low]
            high_rank = rank0[high]
            mirror = mirror + is_one * (high_rank - low_rank)
            low = np.where(is_one, rank0[-1] + low - low_rank, low_rank)
            high = np.where(is_one, rank0[-1] + high - high_rank, high_rank)
        shifts = self._shifts[symbols]
        return _PartialMatches(
            query, position + self.step, low + shifts, high + shifts, mirror
        )

    def continuations(self, matches: _PartialMatches) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(rows, symbols)`` with one entry per match and distinct symbol that extends it in the text."""
        rows = np.arange(len(matches.low))
        symbols = np.zeros_like(matches.low)
        low = matches.low
        high = matches.high
        for bit, rank0 in self._levels:
            low_rank, high_rank = rank0[low], rank0[high]
            low = np.append(low_rank, rank0[-1] + low - low_rank)
            high = np.append(high_rank, rank0[-1] + high - high_rank)
            nonempty = np.flatnonzero(high > low)
            rows = np.tile(rows, 2)[nonempty]
            symbols = np.append(symbols, symbols | 1 << bit)[nonempty]
            low, high = low[nonempty], high[nonempty]
        return rows, symbols


class WordIndex:
    """Index of distinct, non-empty words that supports searching for neighbours at edit distance 1."""

    def __init__(self, words: pa.Array):
        code_points = np.frombuffer(
            arrays.to_byte_buffers(words)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        offsets = arrays.sizes_to_offsets(pc.utf8_length(words).to_numpy())
        alphabet, symbols = arrays.distinct(code_points)
        text = np.append(np.insert(symbols + _DELIMITER + 1, offsets, _DELIMITER), _END)
        self._text = text.astype(np.min_scalar_type(len(alphabet) + _DELIMITER))
        self._starts = offsets + np.arange(len(offsets)) + 1
        self._leftward = _DirectionalIndex(self._text, -1)
        self._rightward = _DirectionalIndex(np.roll(self._text[::-1], -1), 1)

    def near(
        self, query_ids: np.ndarray, exact_left: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one search scheme: match one half of each query word exactly and the other half with one edit.

        Returns parallel arrays of query ids and the ids of words reached by substituting or deleting one code point
        in the inexact half. Insertions need no separate search because they are deletions from the other word.
        """
        batches = np.array_split(query_ids, len(query_ids) // _QUERY_BATCH_SIZE + 1)
        matches = _PartialMatches.joined(
            [self._search(batch, exact_left) for batch in batches]
        )
        match_starts = self._leftward.order[
            matches.mirror if exact_left else matches.low
        ]
        return matches.query, np.searchsorted(self._starts, match_starts)

    def _search(self, query_ids: np.ndarray, exact_left: bool) -> _PartialMatches:
        first, second = (
            (self._leftward, self._rightward)
            if exact_left
            else (self._rightward, self._leftward)
        )
        zeros = np.zeros(len(query_ids), np.int64)
        initial = _PartialMatches(
            query_ids,
            self._from_middle(query_ids, first),
            zeros,
            zeros + len(self._text),
            zeros,
        )
        half_matches = self._exactly(initial, first)
        return self._with_one_error(
            half_matches.turned(self._from_middle(half_matches.query, second)), second
        )

    def _from_middle(
        self, query_ids: np.ndarray, direction: _DirectionalIndex
    ) -> np.ndarray:
        """Return the start position of each word's half in ``direction``. The right half has the middle character."""
        return (self._starts[query_ids] + self._starts[query_ids + 1] - 1) // 2 + min(
            direction.step, 0
        )

    def _exactly(
        self, matches: _PartialMatches, direction: _DirectionalIndex
    ) -> _PartialMatches:
        """Extend matches without edits up to and including the delimiter, dropping those that fail."""
        completed = [matches.take(slice(0))]
        while len(matches.query):
            symbols = self._text[matches.position]
            matches = direction.extend(matches, symbols)
            is_match = matches.high > matches.low
            is_delimiter = symbols == _DELIMITER
            completed.append(matches.take(np.flatnonzero(is_match & is_delimiter)))
            matches = matches.take(np.flatnonzero(is_match & ~is_delimiter))
        return _PartialMatches.joined(completed)

    def _with_one_error(
        self, exact: _PartialMatches, direction: _DirectionalIndex
    ) -> _PartialMatches:
        completed = [exact.take(slice(0))]
        while len(exact.query):
            # Prune patterns with a single occurrence, since they can only match the query word itself.
            exact = exact.take(
                np.flatnonzero(
                    (exact.high - exact.low > 1)
                    & (self._text[exact.position] > _DELIMITER)
                )
            )
            symbols, (rows, candidates) = self._text[
                exact.position
            ], direction.continuations(exact)
            is_substitution = (candidates != symbols[rows]) & (candidates > _DELIMITER)
            substitutions = direction.extend(
                exact.take(rows[is_substitution]), candidates[is_substitution]
            )
            # Deleting any character in a run of repeats gives the same word, so only try the last one.
            deletions = exact.take(
                np.flatnonzero(symbols != self._text[exact.position + direction.step])
            )
            deletions = deletions._replace(position=deletions.position + direction.step)
            completed.append(
                self._exactly(
                    _PartialMatches.joined([substitutions, deletions]), direction
                )
            )
            exact = direction.extend(exact, symbols)
        return _PartialMatches.joined(completed)
