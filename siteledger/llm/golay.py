"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code.

Every 23-bit word is within Hamming distance three of exactly one of 4,096 codewords. A word of
even Hamming weight uses the index of that nearest codeword as its only key. A word of odd weight
uses the nearest codewords of its 23 one-bit neighbours, giving one or six distinct indices. Two
words that differ by one bit have opposite parity, so they always share an index.

Each fingerprint is split into three segments. By the pigeonhole principle, three differing bits
either leave one segment identical and another with at most one error, or put one error in each.
Join keys for the first case combine one segment's raw bits with a codeword index of another; keys
for the second combine an index from each segment. This yields about 50 keys of 33 to 36 bits per
fingerprint, and two unrelated fingerprints collide with a probability of about 2e-8.
"""

from functools import cache
from itertools import combinations, permutations

import numpy as np

#: Fingerprints within this Hamming distance are guaranteed to share a join key.
GUARANTEED_DISTANCE = 3

_WORD_BITS, _INDEX_BITS = 23, 12
_CHECK_BITS = _WORD_BITS - _INDEX_BITS

#: The code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR_POLYNOMIAL = 0b1010_1110_0011

#: The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_fuzzy_join_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprint positions and join keys, with one entry per key."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    first, second, third = indices = [
        find_nearby_codeword_indices(segment) for segment in segments
    ]
    # A missing index is -1, which makes every key built from it negative.
    key_tables = [
        segments[exact][:, None] << _INDEX_BITS | indices[fuzzy]
        for exact, fuzzy in permutations(range(3), 2)
    ]
    pair_keys = first[:, :, None] << _INDEX_BITS | second[:, None, :]
    triple_keys = pair_keys[:, :, :, None] << _INDEX_BITS | third[:, None, None, :]
    key_tables.append(triple_keys.reshape(-1, 6**3))
    keys = np.hstack([keys << 3 | table_id for table_id, keys in enumerate(key_tables)])
    return np.nonzero(keys >= 0)[0], keys[keys >= 0]


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six columns of codeword indices for each 23-bit word, padded with -1."""
    flip_masks = (1 << np.arange(_WORD_BITS)) * (np.bitwise_count(words) & 1)[:, None]
    indices = np.sort(decode(words[:, None] ^ flip_masks))
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices)[:, -6:]


def decode(words: np.ndarray) -> np.ndarray:
    """Return each word's nearest codeword index: the 12 message bits after error correction."""
    return (words ^ _build_syndrome_table()[_compute_syndromes(words)]) >> _CHECK_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> _CHECK_BITS + shift & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    error_positions = (
        bits for count in range(4) for bits in combinations(range(_WORD_BITS), count)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return patterns[np.argsort(_compute_syndromes(patterns))]
