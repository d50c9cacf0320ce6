"""Polynomial hashing of symbol sequences and k-mer winnowing."""

from typing import NamedTuple

import numpy as np

from lendmill.llm.texts import offsets_to_parent_indices

# An odd multiplier (2**64 divided by the golden ratio) and its inverse modulo 2**64.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))
_SHORT_MULTIPLIER = np.uint32(MULTIPLIER >> np.uint64(32))
# Small enough for all intermediate arrays to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**15


class Minimizers(NamedTuple):
    """Spans whose windows all share the same minimizer k-mer, with that k-mer's position and hash."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    positions: np.ndarray
    marks: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    for _ in range(2):
        values = values * MULTIPLIER
        values ^= values >> np.uint64(32)
    return values


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a position-independent hash of each non-empty span of symbols."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        (symbols + np.uint64(1)) * np.cumprod(np.full(len(symbols), MULTIPLIER)),
        out=prefix_sums[1:],
    )
    return mix64(
        (prefix_sums[stops] - prefix_sums[starts])
        * np.cumprod(np.full(len(symbols), _INVERSE))[starts]
    )


def kmer_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """Hash every run of ``k`` consecutive symbols by repeatedly combining the hashes of shorter runs."""
    hashes, length = symbols * MULTIPLIER, 1
    while length < k:
        step = min(length, k - length)
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined *= MULTIPLIER
        combined += hashes[step:]
        hashes, length = combined, length + step
    return hashes


def winnow(data: np.ndarray, offsets: np.ndarray, k: int, window: int) -> Minimizers:
    """Select the minimizer, the leftmost k-mer with the smallest short hash, of every ``window`` bytes of a text.

    Identical windows select the same k-mer at the same offset, and adjacent windows usually share a minimizer.
    Full hashes are computed only for the selected k-mers and returned in ``marks``.
    """
    positions = np.full(len(data), -1, np.int32)
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        selected = _minimizer_positions(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1], k, window
        )
        positions[batch_start : batch_start + len(selected)] = selected + batch_start
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    lengths = np.column_stack([np.diff(offsets) - tail_lengths, tail_lengths]).ravel()
    positions[np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)] = -1
    is_run_start = np.ones(len(data), bool)
    np.not_equal(positions[1:], positions[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    stops = starts + np.diff(starts, append=len(data)) + window - 1
    is_valid = positions[starts] >= 0
    starts, stops = starts[is_valid], stops[is_valid]
    text_indices = offsets_to_parent_indices(np.searchsorted(starts, offsets))
    selected = positions[starts].astype(np.int64)
    return Minimizers(
        text_indices,
        starts,
        stops,
        selected,
        _hashes_at(data, selected, k).view(np.int64),
    )


def _sliding_integer_view(data: np.ndarray, max_bytes: int) -> np.ndarray:
    """Return a view that reads an integer at each byte offset, using the widest type that fits in ``max_bytes``."""
    width = 1 << max_bytes.bit_length() - 1
    return np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=1)


def _minimizer_positions(data: np.ndarray, k: int, window: int) -> np.ndarray:
    """Return each window's minimizer position, using a sliding minimum over packed (hash, position) keys."""
    int_view = _sliding_integer_view(data, min(k, 4))
    hashes = int_view.astype(np.uint32) * _SHORT_MULTIPLIER
    length = int_view.itemsize
    while length < k:
        step = min(length, k - length)
        combined = hashes[:-step] >> 15
        combined ^= hashes[:-step]
        combined *= _SHORT_MULTIPLIER
        combined += hashes[step:]
        hashes, length = combined, length + step
    # Only very wide windows need more than 16 bits each for the hash and the position.
    dtype, bits = (np.uint32, 16) if window - k < 2**10 else (np.uint64, 32)
    keys = (hashes >> 32 - bits).astype(dtype, copy=False) << bits | np.arange(
        len(hashes), dtype=dtype
    )
    length = k
    while length < window:
        step = min(length - k + 1, window - length)
        keys = np.minimum(keys[:-step], keys[step:])
        length = length + step
    return keys & 2**bits - 1


def _hashes_at(data: np.ndarray, positions: np.ndarray, k: int) -> np.ndarray:
    """Hash the ``k`` bytes starting at each of the given positions."""
    int_view = _sliding_integer_view(data, min(k, 8))
    hashes = np.zeros(len(positions), np.uint64)
    last_offset = k - int_view.itemsize
    for offset in [*range(0, last_offset, int_view.itemsize), last_offset]:
        hashes = mix64(hashes + int_view[offset:][positions])
    return hashes
