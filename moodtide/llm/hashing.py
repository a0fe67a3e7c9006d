"""64-bit word and n-gram hashes that are deterministic across machines."""

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash per n-gram, or an empty array if there are fewer than ``ngram_size`` words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    combined = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        combined *= _GOLDEN_GAMMA
        combined += word_hashes[offset : offset + num_ngrams]
    return mix64(combined)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    order = np.argsort(values)
    run_lengths = np.diff(find_run_starts(values[order]), append=len(values))
    counts = np.empty(len(values), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts
