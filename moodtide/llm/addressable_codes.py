"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integer encoding with random access.

Each value is split into chunks, least significant first. Level 0 stores the first chunk of every value, level 1 the
second chunk of values that need one, and so on. A continuation bitmap marks the values that extend to the next level,
and the rank of a value's bit is its index in that level. A rank directory makes this lookup constant time.

Binary layout, in little-endian 64-bit words: the number of levels; each level's chunk width and length; then each
level's packed chunks, followed by its bitmap and rank directory (both omitted for the last level).
"""

from dataclasses import dataclass

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_CONTINUATION_BITS = 1 + 64 / _BLOCK_BITS


def _count_packed_words(count: int, width: int) -> int:
    """Count the words needed to pack chunks in groups of 64, plus a padding word to keep 8-byte reads in bounds."""
    return -(-count // 64) * width + 1


def _count_blocks(count: int) -> int:
    return count // _BLOCK_BITS + 1


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of ``values``."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                counts_by_bit[low]
                * (high - low + _CONTINUATION_BITS * (high < max_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros(_count_packed_words(len(chunks), width), _WORD_DTYPE)
    groups = words[:-1].reshape(-1, width)
    for lane, lane_chunks in enumerate(
        np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T.copy()
    ):
        word_index, shift = divmod(lane * width, 64)
        groups[:, word_index] |= lane_chunks.astype(_WORD_DTYPE) << shift
        if shift + width > 64:
            groups[:, word_index + 1] |= lane_chunks >> (64 - shift)
    return words


def encode(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode unsigned 32-bit integers using the given chunk widths, or the optimal widths by default."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"{values.max()} does not fit into chunks of {widths} bits")
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack(values & ((1 << width) - 1), width))
        if level < len(widths):
            values = values >> width
            has_next_chunk = values != 0
            padding = _count_blocks(len(values)) * _BLOCK_BITS - len(values)
            bitmap = np.packbits(
                np.pad(has_next_chunk, (0, padding)), bitorder="little"
            ).view(_WORD_DTYPE)
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=_WORD_DTYPE)
            )
            sections += [bitmap, np.cumsum(popcounts) - popcounts]
            values = values.compress(has_next_chunk)
    return np.concatenate([np.array(header, _WORD_DTYPE), *sections]).tobytes()


@dataclass(frozen=True)
class _Level:
    width: int
    packed: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        windows = np.ndarray(
            self.packed.nbytes - 7, _WORD_DTYPE, self.packed, strides=(1,)
        )
        offsets = indices * self.width
        return (windows[offsets >> 3] >> (offsets & 7).view(_WORD_DTYPE)).astype(
            np.uint32
        ) & ((1 << self.width) - 1)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7).astype(np.uint8)
            & 1
        ).view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        block, bit_offset = np.divmod(indices, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(_WORD_DTYPE)
        masked = self.bitmap.reshape(-1, _BLOCK_WORDS)[block] & (
            (np.uint64(1) << mask_widths) - np.uint64(1)
        )
        return (
            self.directory[block]
            + np.bitwise_count(masked).sum(axis=1, dtype=_WORD_DTYPE)
        ).astype(np.int64)


class DirectlyAddressableCodes:
    """Zero-copy reader for encoded integers. Values are decoded lazily, so the buffer can be a memory-mapped file."""

    def __init__(self, buffer, offset: int = 0):
        def read_words(count: int) -> np.ndarray:
            nonlocal offset
            words = np.frombuffer(buffer, _WORD_DTYPE, count, offset)
            offset += words.nbytes
            return words

        level_headers = read_words(2 * int(read_words(1)[0])).reshape(-1, 2).tolist()
        self._count = level_headers[0][1]
        self._levels = []
        for level, (width, count) in enumerate(level_headers, start=1):
            num_blocks = _count_blocks(count) if level < len(level_headers) else 0
            packed, bitmap = read_words(_count_packed_words(count, width)), read_words(
                num_blocks * _BLOCK_WORDS
            )
            self._levels.append(_Level(width, packed, bitmap, read_words(num_blocks)))

    def __len__(self) -> int:
        return self._count

    def at(self, indices: np.ndarray | list[int]) -> np.ndarray:
        """Decode the values at ``indices``. Each costs one chunk read and one rank query per level it spans."""
        return self._read(np.asarray(indices, np.int64), _Level.rank)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``, using only one rank query per level."""
        return self._read(
            np.arange(start, stop),
            lambda level, run: level.rank(run[:1]) + np.arange(len(run)),
        )

    def _read(self, indices: np.ndarray, rank_fn) -> np.ndarray:
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._count:
            raise IndexError(f"places must be from 0 to {self._count - 1}")
        values = self._levels[0].chunks(indices)
        pending = np.arange(len(indices))
        shift = 0
        for level, next_level in zip(self._levels, self._levels[1:]):
            continuing = np.flatnonzero(level.goes_on(indices))
            indices = rank_fn(level, indices[continuing])
            pending = pending[continuing]
            shift = shift + level.width
            values[pending] |= next_level.chunks(indices) << shift
        return values.astype("<u4", copy=False)
