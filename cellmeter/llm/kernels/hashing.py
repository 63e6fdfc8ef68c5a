"""64-bit hashes of byte ranges and word sequences, deterministic across machines and batches."""

import numpy as np

from cellmeter.llm.kernels.ragged import counts_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(_GOLDEN_GAMMA), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = (
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) * _FIRST_MULTIPLIER
    hashes ^= hashes >> 29
    hashes += lengths.astype(np.uint64) * _GOLDEN_GAMMA

    long_ids = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_ids] - 1) // 8
    range_ids = np.repeat(long_ids, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail = (
        windows[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    hashes[long_ids] += np.add.reduceat(
        mix64(mix64(tail) + offsets.astype(np.uint64)),
        counts_to_offsets(n_tail_blocks)[:-1],
    )
    return mix64(hashes)


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Hash each run of consecutive items in constant time per run.

    Uses a polynomial rolling hash: the difference of two prefix sums, divided by the base's power at the run's start.
    """
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.full(len(hashes), _GOLDEN_GAMMA).cumprod(), out=prefix_sums[1:]
    )
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.full(len(prefix_sums), _GOLDEN_GAMMA_INVERSE).cumprod()[starts]
    )
