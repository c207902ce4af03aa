"""Simple-8b encoding of 32-bit ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each word are a selector that determines how ids are packed into the other 60,
with the first id in the lowest bits. Each block of ``IDS_PER_BLOCK`` ids starts on a new word whose
offset is recorded, so any range can be decoded without reading earlier blocks. An id wider than
``ESCAPE_BITS`` bits, such as a negative mask, would force a nearly empty word. Such ids are escaped:
the slot holds 0, and a separate word stores the position and value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallywalk.llm.arrays import sizes_to_offsets

# Ids per word and bits per id for selectors 0 to 15, as given in the paper.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
IDS_PER_BLOCK = 1024
ESCAPE_BITS = 20
_SELECTOR_SHIFT = np.uint64(60)
_POSITION_SHIFT = np.uint64(32)


@dataclass(frozen=True)
class EncodedIds:
    """``size`` ids packed into ``words``. Block ``i`` spans the words from ``block_offsets[i]`` to the next offset."""

    size: int
    block_offsets: np.ndarray
    escapes: np.ndarray
    words: np.ndarray


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most ids without crossing a block boundary."""
    n_blocks = -(-len(values) // IDS_PER_BLOCK)
    padded = np.full(n_blocks * IDS_PER_BLOCK, 2**32 - 1, np.uint32)
    padded[: len(values)] = values
    window_max = padded.reshape(n_blocks, IDS_PER_BLOCK)
    window_size = 1
    selectors = np.full(window_max.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        step = SELECTOR_COUNTS[selector] - window_size
        window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
        window_size = window_size + step
        fits = window_max < 1 << int(SELECTOR_BITS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _word_starts(selectors: np.ndarray, size: int) -> np.ndarray:
    """Return the position of each word's first id, stepping through all blocks in one vectorized loop."""
    steps = SELECTOR_COUNTS.astype(np.uint8)[selectors]
    is_start = np.zeros(size, bool)
    positions = np.arange(0, size, IDS_PER_BLOCK)
    block_ends = np.minimum(positions + IDS_PER_BLOCK, size)
    while len(positions):
        is_start[positions] = True
        positions = positions + steps[positions]
        if not (is_active := positions < block_ends).all():
            positions = positions[is_active]
            block_ends = block_ends[is_active]
    return np.flatnonzero(is_start)


def _slot_shifts(selector: int) -> list[tuple[int, np.uint64]]:
    """Return the slot index and bit shift of each id in a word, or an empty list for zero-run selectors."""
    return [
        (slot, np.uint64(slot * SELECTOR_BITS[selector]))
        for slot in range(SELECTOR_COUNTS[selector])
        if SELECTOR_BITS[selector]
    ]


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode up to 2**32 ids, keeping only the low 32 bits of each."""
    values = ids.astype(np.uint32)
    escape_positions = np.flatnonzero(values >> ESCAPE_BITS)
    escapes = (
        escape_positions.astype(np.uint64) << _POSITION_SHIFT | values[escape_positions]
    )
    values[escape_positions] = 0
    selectors = _choose_selectors(values)
    word_starts = _word_starts(selectors, len(values))
    word_selectors = selectors[word_starts]
    words = np.empty(len(word_starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(word_selectors)):
        word_indices = np.flatnonzero(word_selectors == selector)
        starts = word_starts[word_indices]
        packed = np.full(len(word_indices), np.uint64(selector) << _SELECTOR_SHIFT)
        for slot, shift in _slot_shifts(selector):
            packed |= values[slot:][starts].astype(np.uint64) << shift
        words[word_indices] = packed
    block_offsets = np.searchsorted(
        word_starts, np.arange(0, len(values) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    )
    return EncodedIds(len(values), block_offsets.astype(np.uint64), escapes, words)


def decode(encoded: EncodedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
    stop = encoded.size if stop is None else min(stop, encoded.size)
    if start >= stop:
        return np.empty(0, "<u4")
    start_block = start // IDS_PER_BLOCK
    stop_block = -(-stop // IDS_PER_BLOCK)
    words = encoded.words[
        encoded.block_offsets[start_block] : encoded.block_offsets[stop_block]
    ]
    word_selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    offsets = sizes_to_offsets(SELECTOR_COUNTS[word_selectors])
    values = np.zeros(offsets[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(word_selectors)):
        word_indices = np.flatnonzero(word_selectors == selector)
        starts = offsets[word_indices]
        packed = words[word_indices]
        mask = np.uint64((1 << int(SELECTOR_BITS[selector])) - 1)
        for slot, shift in _slot_shifts(selector):
            values[slot:][starts] = packed >> shift & mask
    values = values[start - start_block * IDS_PER_BLOCK :][: stop - start]
    escape_positions = (encoded.escapes >> _POSITION_SHIFT).astype(np.int64)
    in_range = (escape_positions >= start) & (escape_positions < stop)
    values[escape_positions[in_range] - start] = encoded.escapes[in_range].astype(
        np.uint32
    )
    return values
