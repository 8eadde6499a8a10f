"""Approximate matching of a text against a block of items, using a q-gram filter and banded alignment.

A window of ``m`` characters that occurs with at most ``k`` edits shares at least ``m - q + 1 - k * q`` of its
q-grams with that occurrence (the q-gram lemma; Jokinen and Ukkonen, 1991), on at most ``k + 1`` adjacent
diagonals. Diagonal bands overlap by half, so one band contains all these hits and the filter has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tapstar.llm.batches import concat_ranges
from tapstar.llm.characters import SPACE, normalise_code_points

_SENTINEL_CHAR = 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Batch size limits that bound memory use per step, however long or repetitive the text is.
_CHARS_AT_ONCE = 1 << 17
_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_AT_ONCE = 1 << 13


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching parameters.

    An item matches if any ``window`` consecutive characters of it occur in the text with at most ``max_edits`` edits.
    Both are lowercased, and each run of whitespace and punctuation is collapsed to one space. An item shorter than
    ``window`` must match in full, with proportionally fewer edits, capped so that at least one q-gram stays intact.
    Items shorter than ``min_chars`` are too short to be reliable evidence and never match.
    """

    window: int = 80
    max_edits: int = 6
    q: int = 10
    min_chars: int = 30

    def __post_init__(self):
        if (
            not 0 < self.q <= self.min_chars <= self.window
            or self.window < (self.max_edits + 1) * self.q
        ):
            raise ValueError(
                "Need 0 < q <= min_chars <= window, and a window of at least (max_edits + 1) * q."
            )

    def budget(self, length):
        """Return the maximum number of edits allowed in a window of the given length."""
        return np.minimum(length * self.max_edits // self.window, length // self.q - 1)


class Match(NamedTuple):
    """The text span covered by an item's overlapping matched windows, and their minimum edit distance.

    The boundaries are approximate and may be off by the number of edits.
    """

    item: int
    start: int
    end: int
    edits: int


class QGramIndex:
    """An index over the concatenated items, with q-gram positions sorted by hash."""

    def __init__(self, texts: Sequence[str], tolerance: MatchTolerance):
        self.tolerance = tolerance
        self.band_step = max(tolerance.max_edits, 1)
        items = [self._fold(f" {text} ")[0][1:-1] for text in texts]
        lengths = np.array([len(item) for item in items], np.int64)
        self.chars = np.concatenate(
            [*items, np.full(tolerance.window, _SENTINEL_CHAR, np.uint32)]
        )
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.item_at = np.repeat(np.arange(len(items), dtype=np.int32), lengths)
        self.windows = np.minimum(lengths, tolerance.window)
        self.budgets = tolerance.budget(self.windows)
        self.thresholds = self.windows - tolerance.q + 1 - self.budgets * tolerance.q

        is_indexable = lengths >= tolerance.min_chars
        positions = concat_ranges(
            self.starts[is_indexable], lengths[is_indexable] - tolerance.q + 1
        )
        hashes = self._gram_hashes(self.chars)[positions]
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.positions = positions[order]
        slot_bits = min(24, len(positions).bit_length() + 5)
        self.shift = np.uint32(32 - slot_bits)
        self.is_used = np.zeros(1 << slot_bits, bool)
        self.is_used[self.hashes >> self.shift] = True

    def search(self, text: str) -> list[Match]:
        """Return all matches, sorted by item and start, with code point offsets into the original text."""
        chars, keep_mask = self._fold(text)
        windows = sorted(self._matching_windows(chars, 0, len(chars)))
        if not windows:
            return []
        merged = [Match(*windows[0])]
        for item, start, end, edits in windows:
            last = merged[-1]
            if item == last.item and start <= last.end:
                merged[-1] = Match(
                    item, last.start, max(last.end, end), min(last.edits, edits)
                )
            else:
                merged.append(Match(item, start, end, edits))
        original_offsets = np.flatnonzero(keep_mask)
        return [
            Match(
                item,
                int(original_offsets[start]),
                int(original_offsets[end - 1]) + 1,
                edits,
            )
            for item, start, end, edits in merged
        ]

    def _fold(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised characters and a mask of the original code points that were retained."""
        chars = normalise_code_points(text)
        keep_mask = chars != SPACE
        keep_mask[1:] |= chars[:-1] != SPACE
        keep_mask[:1] = True
        return chars[keep_mask], keep_mask

    def _gram_hashes(self, chars: np.ndarray) -> np.ndarray:
        """Hash each q-gram. Collisions only add false positives, which the alignment step rejects."""
        n_grams = max(len(chars) - self.tolerance.q + 1, 0)
        hashes = np.zeros(n_grams, np.uint32)
        for offset in range(self.tolerance.q):
            hashes += chars[offset : offset + n_grams]
            hashes *= _HASH_MULTIPLIER
        return hashes

    def _matching_windows(
        self, chars: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (item, start, end, edits) per matching window, bisecting ranges that exceed the batch size limits."""
        overlap = self.tolerance.window + self.tolerance.max_edits
        if stop - start <= max(_CHARS_AT_ONCE, 3 * overlap):
            chunk = chars[start:stop]
            hashes = self._gram_hashes(chunk)
            text_positions = np.flatnonzero(self.is_used.take(hashes >> self.shift))
            index_offsets = np.searchsorted(self.hashes, hashes[text_positions])
            hit_counts = (
                np.searchsorted(self.hashes, hashes[text_positions], side="right")
                - index_offsets
            )
            if hit_counts.sum() <= _HITS_AT_ONCE or stop - start <= 3 * overlap:
                bands, window_starts = self._candidates(
                    np.repeat(text_positions, hit_counts),
                    self.positions[concat_ranges(index_offsets, hit_counts)],
                )
                for batch_start in range(0, len(window_starts), _ALIGNMENTS_AT_ONCE):
                    batch_slice = slice(batch_start, batch_start + _ALIGNMENTS_AT_ONCE)
                    yield from self._aligned(
                        chunk, start, bands[batch_slice], window_starts[batch_slice]
                    )
                return
        middle = (start + stop - overlap) // 2
        yield from self._matching_windows(chars, start, middle + overlap)
        yield from self._matching_windows(chars, middle, stop)

    def _candidates(
        self, places: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the band and start of each window whose hit count in that band meets the q-gram lemma threshold."""
        n_chars = len(self.chars)
        hit_keys = (
            places - item_positions
        ) // self.band_step * n_chars + item_positions
        hits = np.sort(np.concatenate([hit_keys, hit_keys - n_chars]))
        items = self.item_at[hits % n_chars]
        last_required_hit = np.arange(len(hits)) + self.thresholds[items] - 1
        min_starts = (
            hits.take(last_required_hit, mode="clip")
            + self.tolerance.q
            - self.windows[items]
        )
        meets_threshold = (last_required_hit < len(hits)) & (min_starts <= hits)
        if not meets_threshold.any():
            return hits[:0], hits[:0]
        hits = hits[meets_threshold]
        items = items[meets_threshold]
        min_starts = min_starts[meets_threshold]
        band_offsets = hits - hits % n_chars
        max_starts = np.minimum(
            hits, band_offsets + self.ends[items] - self.windows[items]
        )
        min_starts = np.maximum(min_starts, band_offsets + self.starts[items])
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        return np.divmod(
            concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0)),
            n_chars,
        )

    def _aligned(
        self,
        text: np.ndarray,
        offset: int,
        bands: np.ndarray,
        window_starts: np.ndarray,
    ) -> Iterator[tuple]:
        """Verify candidates with a vectorised semi-global edit distance (free start and end) in the widened band."""
        items = self.item_at[window_starts]
        lengths = self.windows[items]
        max_length = lengths.max()
        band_width = 2 * (self.band_step + self.tolerance.max_edits)
        origins = window_starts + bands * self.band_step - self.tolerance.max_edits
        text_positions = origins + np.arange(max_length + band_width)[:, None]
        text_chars = np.where(
            (text_positions >= 0) & (text_positions < len(text)),
            text.take(text_positions, mode="clip"),
            _SENTINEL_CHAR,
        )

        costs = np.zeros((band_width, len(window_starts)), np.int16)
        final_costs = costs.copy()
        last_rows = set((lengths - 1).tolist())
        for row, item_chars in enumerate(
            self.chars[window_starts + np.arange(max_length)[:, None]]
        ):
            deletion_costs = costs[1:] + 1
            costs += text_chars[row : row + band_width] != item_chars
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for power in range(self.tolerance.max_edits.bit_length()):
                n_insertions = 1 << power
                np.minimum(
                    costs[n_insertions:],
                    costs[:-n_insertions] + n_insertions,
                    out=costs[n_insertions:],
                )
            if row in last_rows:
                np.copyto(final_costs, costs, where=lengths == row + 1)

        edits = final_costs.min(axis=0)
        ends = np.clip(origins + lengths + final_costs.argmin(axis=0), 1, len(text))
        alignments = np.stack(
            [items, offset + np.maximum(ends - lengths, 0), offset + ends, edits],
            axis=1,
        )
        return map(tuple, alignments[edits <= self.budgets[items]].tolist())
