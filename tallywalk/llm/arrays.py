"""NumPy helpers for processing Arrow strings on executors: chunking, word tokenization and span hashing."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2**21
ROW_BYTES = 64
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Odd multipliers for two independent polynomial hashes, and the constants of the SplitMix64 finaliser.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding each slice's last item, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(weights)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` present in ``sorted_values``, which must be ascending."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans, which must be sorted by start. Adjacent spans are not merged."""
    running_max_end = np.maximum.accumulate(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= running_max_end[:-1]
    return starts[is_group_start], running_max_end[np.roll(is_group_start, -1)]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    for shift, multiplier in HASH_MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that memory use scales with ``limit`` or the longest text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        yield from (batch[row_slice] for row_slice in slices_by_weight(sizes, limit))


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from the bytes of ``values``, split at ``offsets`` (in elements, not bytes)."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def byte_mask(data: np.ndarray, char_class: str) -> np.ndarray:
    """Return a mask of the bytes matching ``char_class``, which must treat all non-ASCII characters alike."""
    matches = re.compile(char_class).match
    return np.frombuffer(
        data.tobytes().translate(
            bytes(bool(matches(chr(byte))) for byte in range(256))
        ),
        bool,
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    terms: pa.Array
    term_ids: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        char_class: str = NON_WHITESPACE_PATTERN,
        lower: bool = False,
    ) -> TokenizedTexts:
        """Tokenize ``texts`` into maximal runs of ``char_class``. If ``lower`` is set, lowercase ASCII first."""
        data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts) if lower else texts)
        in_word = byte_mask(data, char_class)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = to_binary_array(
            data[in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, offsets)
        return cls(
            data,
            offsets,
            starts,
            ends,
            bounds,
            words.dictionary,
            words.indices.to_numpy(),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word sliding window within a text, and the window count per text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), window_counts

    def span_hashes(
        self, span_starts: np.ndarray, widths: np.ndarray | int, variant: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit hash of each word span, in constant time per span. Each variant is an independent hash."""
        terms = self.terms.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)
        )[self.term_ids]
        base = HASH_BASES[variant]
        powers, inverse_powers = (
            np.full(len(hashes), factor, np.uint64).cumprod()
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=prefix_sums[1:])
        return mix(
            (prefix_sums[span_starts + widths] - prefix_sums[span_starts])
            * inverse_powers[span_starts]
        )
