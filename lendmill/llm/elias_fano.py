"""Elias-Fano encoding: ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each, with random access.

Each value's low bits are stored verbatim. Its high bits plus its index give the position of a set bit in a
second bit vector, so the i-th value is decoded with a select query for that vector's i-th set bit.
"""

from typing import NamedTuple

import numpy as np

WORD = np.dtype("<u8")
RANK = np.dtype("<u4")
# Number of words of high bits per select directory entry.
BLOCK_WORDS = 8


class EliasFano(NamedTuple):
    """An encoded sequence of fewer than 2**32 values. ``ranks`` counts the set bits before each block of ``highs``."""

    length: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    ranks: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize as four little-endian words (length, low bits, low words, blocks), then lows, highs and ranks."""
        header = np.array(
            [self.length, self.low_bits, len(self.lows), len(self.ranks)], WORD
        )
        return b"".join(
            part.tobytes() for part in (header, self.lows, self.highs, self.ranks)
        )

    def values_at(self, indexes: np.ndarray) -> np.ndarray:
        """Decode only the values at ``indexes`` and return them as unsigned 64-bit integers."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.length)).any():
            raise IndexError(f"the sequence has {self.length} values")
        word, shift = np.divmod(
            indexes.astype(WORD) * np.uint64(self.low_bits), np.uint64(64)
        )
        unmasked_low = self.lows[word] >> shift | self.lows[word + 1] << np.uint64(
            1
        ) << (np.uint64(63) - shift)
        high = (self._select(indexes) - indexes).astype(WORD)
        return high << np.uint64(self.low_bits) | unmasked_low & np.uint64(
            2**self.low_bits - 1
        )

    def _select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks, searching by block, then word, then bit."""
        block = np.searchsorted(self.ranks, indexes, side="right") - 1
        words = self.highs.reshape(-1, BLOCK_WORDS)[block]
        popcounts = np.bitwise_count(words)
        local_rank = (indexes - self.ranks[block])[:, None]
        precedes_target = popcounts.cumsum(axis=1, dtype=np.int64) <= local_rank
        word = precedes_target.sum(axis=1)
        local_rank = local_rank - (popcounts * precedes_target).sum(
            axis=1, dtype=np.int64, keepdims=True
        )
        bits = np.unpackbits(
            words[np.arange(len(word)), word].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return 64 * (BLOCK_WORDS * block + word) + (
            bits.cumsum(axis=1, dtype=np.uint8) <= local_rank
        ).sum(axis=1)


def encode(values: np.ndarray) -> EliasFano:
    """Encode a non-decreasing sequence of unsigned integers. Duplicates and empty input are allowed."""
    values = np.asarray(values).astype(WORD)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not fall")
    low_bits = (
        max((int(values[-1]) // len(values)).bit_length() - 1, 0) if len(values) else 0
    )
    bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, count=low_bits, bitorder="little"
    )
    positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
        len(values)
    )
    high_bitmap = np.zeros(positions.max(initial=0) + 1, bool)
    high_bitmap[positions] = True
    highs = _pack_bits(high_bitmap, BLOCK_WORDS)
    popcounts = np.bitwise_count(highs).reshape(-1, BLOCK_WORDS).sum(axis=1)
    lows = np.append(_pack_bits(bits.ravel(), 1), np.uint64(0))
    return EliasFano(
        len(values),
        low_bits,
        lows,
        highs,
        (popcounts.cumsum() - popcounts).astype(RANK),
    )


def from_bytes(data: bytes) -> EliasFano:
    """Deserialize the output of ``EliasFano.to_bytes`` as a zero-copy view."""
    length, low_bits, n_lows, n_blocks = np.frombuffer(data, WORD, 4).tolist()
    words = np.frombuffer(data, WORD, 4 + n_lows + BLOCK_WORDS * n_blocks)
    ranks = np.frombuffer(data, RANK, n_blocks, words.nbytes)
    return EliasFano(
        length, low_bits, words[4 : 4 + n_lows], words[4 + n_lows :], ranks
    )


def _pack_bits(bits: np.ndarray, alignment_words: int) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(
        packed, (0, 8 * alignment_words - len(packed) % (8 * alignment_words))
    ).view(WORD)
