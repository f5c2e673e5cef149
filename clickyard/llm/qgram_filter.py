"""Find approximate matches of benchmark passages in texts using the q-gram lemma.

A passage of w characters that matches with at most k edits shares at least w + 1 - q(k + 1) of its
q-grams with the text, on k + 1 adjacent diagonals of the alignment matrix. Diagonals are grouped
into bands that overlap by k, so one band contains all of those hits. A passage is aligned only
along bands in which it has enough hits. The filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from clickyard.llm.arrays import concat_ranges, slice_by_weight, run_offsets
from clickyard.llm.texts import decode_utf8

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLOTS_PER_QGRAM = 32
_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a benchmark item against a text.

    An item matches if any ``passage`` consecutive characters of it occur with at most ``edits``
    edits. A shorter item must match in full, with proportionally fewer edits. Items shorter than
    ``shortest_item`` characters never match, because they would occur in clean texts by chance.
    """

    passage: int = 80
    edits: int = 6
    q: int = 10
    shortest_item: int = 30

    def __post_init__(self) -> None:
        if not (0 < self.q <= self.shortest_item <= self.passage and self.edits >= 0):
            raise ValueError("need 0 < q <= shortest_item <= passage, and edits >= 0")
        if self.least_hits(np.arange(self.shortest_item, self.passage + 1)).min() < 1:
            raise ValueError(
                "so many edits can destroy every q-gram; choose a smaller q"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return lengths * self.edits // self.passage

    def least_hits(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.budget(lengths) + 1)


class QGramIndex:
    """A q-gram index over benchmark items packed into a single character array."""

    def __init__(self, items: list[bytes], rule: MatchRule):
        self.rule = rule
        self.band_step = 2 * rule.edits + 4
        # Enough padding that no band or passage spans two adjacent texts or items.
        self.gap = rule.passage + self.band_step + 2 * rule.edits
        self.characters, self.starts, self.lengths = pack_code_points(items, self.gap)
        self.passages = np.minimum(self.lengths, rule.passage)

        counts = np.where(
            self.lengths >= rule.shortest_item, self.lengths - rule.q + 1, 0
        )
        positions = concat_ranges(self.starts, counts)
        hashes = _qgram_hashes(self.characters, rule.q)[positions]
        self.places = positions[np.argsort(hashes, kind="stable")].astype(np.int32)
        self.hashes = np.sort(hashes)
        slot_bits = min((_SLOTS_PER_QGRAM * len(positions) + 1).bit_length(), 24)
        self.slot_shift = np.uint32(32 - slot_bits)
        self.occupied = np.zeros(1 << slot_bits, bool)
        self.occupied[hashes >> self.slot_shift] = True

    def matches(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """Return sorted (text index, item index, minimum passage edit distance) tuples."""
        characters, starts, _ = pack_code_points(texts, self.gap)
        min_edits: dict[tuple[int, int], int] = {}
        for bands, passage_starts in self._regions(characters):
            item_indices = self._item_at(passage_starts)
            offsets = passage_starts + bands * self.band_step - len(self.characters)
            edits = self._align(
                characters, passage_starts, offsets, self.passages[item_indices]
            )
            text_indices = np.searchsorted(starts - self.gap, offsets, side="right") - 1
            candidates = np.column_stack([text_indices, item_indices, edits])
            within_budget = candidates[
                edits <= self.rule.budget(self.passages[item_indices])
            ]
            for text_index, item_index, count in np.unique(
                within_budget, axis=0
            ).tolist():
                min_edits[text_index, item_index] = min(
                    count, min_edits.get((text_index, item_index), count)
                )
        return sorted((*pair, count) for pair, count in min_edits.items())

    def _regions(
        self, characters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of the bands and passage start positions that pass the filter."""
        hashes = _qgram_hashes(characters, self.rule.q)
        positions = np.flatnonzero(self.occupied.take(hashes >> self.slot_shift))
        hit_starts = np.searchsorted(self.hashes, hashes[positions])
        hit_counts = (
            np.searchsorted(self.hashes, hashes[positions], side="right") - hit_starts
        )
        for chunk in slice_by_weight(hit_counts, _HITS_AT_ONCE):
            # Chunks overlap by more than a passage so that one chunk contains all hits of a match.
            chunk = slice(
                np.searchsorted(positions, positions[chunk.start] - self.gap),
                chunk.stop,
            )
            item_positions = self.places[
                concat_ranges(hit_starts[chunk], hit_counts[chunk])
            ]
            diagonals = (
                np.repeat(positions[chunk], hit_counts[chunk])
                - item_positions
                + len(self.characters)
            )
            cells = self._dense_passages(diagonals, item_positions)
            for start in range(0, len(cells), _ALIGNMENT_BATCH_SIZE):
                yield np.divmod(
                    cells[start : start + _ALIGNMENT_BATCH_SIZE], len(self.characters)
                )

    def _dense_passages(
        self, diagonals: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        """Return passages with enough hits in a band, as ``band * len(characters) + start``."""
        size, rule = len(self.characters), self.rule
        bands, band_offsets = np.divmod(diagonals, self.band_step)
        cells = bands * size + item_positions
        cells = np.sort(np.append(cells, cells[band_offsets < rule.edits] - size))

        # A hit and the later hit that reaches the minimum count must fall within one passage.
        item_indices = self._item_at(cells % size)
        passage_lengths = self.passages[item_indices]
        last_hit_indices = np.arange(len(cells)) + rule.least_hits(passage_lengths) - 1
        item_starts = cells // size * size + self.starts[item_indices]
        earliest = np.maximum(
            cells.take(last_hit_indices, mode="clip") + rule.q - passage_lengths,
            item_starts,
        )
        latest = np.minimum(
            cells, item_starts + self.lengths[item_indices] - passage_lengths
        )
        is_valid = (last_hit_indices < len(cells)) & (earliest <= latest)
        earliest = earliest[is_valid]
        latest = latest[is_valid]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        return concat_ranges(earliest, latest - earliest + 1)

    def _align(
        self,
        characters: np.ndarray,
        passage_starts: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return each passage's edit distance to the closest text substring along its band.

        Alignments are vectorized and advance one passage character per step. ``costs`` has one row
        per diagonal. ``offsets`` are the text positions where each passage starts on its band's
        first diagonal.
        """
        width = self.band_step + self.rule.edits
        text = characters.take(
            offsets + np.arange(lengths.max() + width)[:, None], mode="clip"
        )
        passage = self.characters[passage_starts + np.arange(lengths.max())[:, None]]
        costs = np.zeros((width, len(passage_starts)), np.int16)
        distances = np.zeros(len(passage_starts), np.int64)
        for step, expected_chars in enumerate(passage):
            deletion_costs = costs[1:] + 1
            costs += text[step : step + width] != expected_chars
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            insertions = 1
            while insertions <= self.rule.edits:
                np.minimum(
                    costs[insertions:],
                    costs[:-insertions] + insertions,
                    out=costs[insertions:],
                )
                insertions *= 2
            done = lengths == step + 1
            distances[done] = costs[:, done].min(axis=0)
        return distances

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


def pack_code_points(
    texts: list[bytes], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack texts into one code point array, and return it with each text's start and length.

    Each text is normalized to lowercase alphanumeric words separated by single spaces, and is
    padded with ``gap`` zeros on either side.
    """
    lowered = [decode_utf8(text).lower() + " " for text in texts]
    codes = np.frombuffer(" ".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32)
    is_alnum = np.char.isalnum(
        np.arange(codes.max() + 1, dtype=np.uint32).view("U1")
    ).take(codes)
    keep_mask = is_alnum.copy()
    keep_mask[1:] |= is_alnum[:-1]
    sizes = np.array([len(text) + 1 for text in lowered], np.int64)
    sizes = np.add.reduceat(keep_mask, run_offsets(sizes), dtype=np.int64)
    normalized = np.where(is_alnum, codes, np.uint32(ord(" ")))[keep_mask]

    starts = run_offsets(sizes + gap) + gap
    lengths = np.maximum(sizes - 1, 0)
    characters = np.zeros(len(normalized) + gap * (len(texts) + 1), np.uint32)
    for start, source_start, length in zip(starts, run_offsets(sizes), lengths):
        characters[start : start + length] = normalized[
            source_start : source_start + length
        ]
    return characters, starts, lengths


def _qgram_hashes(characters: np.ndarray, q: int) -> np.ndarray:
    """Hash every q-gram. Collisions only add false positives, which the alignment rejects."""
    hashes = np.zeros(len(characters) - q + 1, np.uint32)
    for offset in range(q):
        hashes += characters[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes
