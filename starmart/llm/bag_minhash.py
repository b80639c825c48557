"""BagMinHash signatures (Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", 2018).

Each unit of an element's weight is a level with its own Poisson process, seeded by the element. Each point of a
process is assigned to a random signature slot, which stores the minimum arrival time. Two bags match in a slot
if and only if the earliest point of their union comes from a shared level, which happens with probability
equal to their weighted Jaccard similarity.

A range of levels starts as a single process with the summed rate, and is split only while its next point could
still change the signature, so large weights cost little more than small ones. Updates are vectorized in numpy
across all processes in a batch. Time is measured in integer ticks, so signatures do not depend on batching.
"""

from typing import NamedTuple

import numpy as np

from starmart.llm.batches import positions_in_segments
from starmart.llm.shingles import HASH_STRIDE, MultisetBatch, mix64

_TICKS_PER_UNIT = 2.0**44
# When few processes remain, they share this many points per step, so small bags finish in few steps.
_POINTS_PER_STEP = 1 << 14


class _Processes(NamedTuple):
    """Poisson processes over `levels` levels each, of which the lowest `covered` lie within the element's weight."""

    bag: np.ndarray
    levels: np.ndarray
    covered: np.ndarray
    time: np.ndarray
    state: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return (
            self
            if len(indices) == len(mask)
            else _Processes(*(column[indices] for column in self))
        )


def compute_signatures(bags: MultisetBatch, n_hashes: int, seed: int = 0) -> np.ndarray:
    """Return a signature matrix with one row of `n_hashes` values per bag."""
    signatures = np.full((bags.count, n_hashes), np.iinfo(np.int64).max)
    active = _init_root_processes(bags, seed)
    while len(active.bag):
        is_leaf = active.levels == 1
        parts = [
            _update_signatures(active.where(is_leaf), signatures),
            *_split_processes(active.where(~is_leaf)),
        ]
        max_times = signatures.max(axis=1)
        parts = [
            part.where((part.covered > 0) & (part.time < max_times[part.bag]))
            for part in parts
        ]
        active = _Processes(*map(np.concatenate, zip(*parts)))
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and hash each band, with its index, to a 64-bit key."""
    bands = signatures.view(np.uint64).reshape(
        len(signatures), n_bands, signatures.shape[1] // n_bands
    )
    keys = np.arange(n_bands, dtype=np.uint64) * HASH_STRIDE
    for slot in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, slot])
    return keys.view(np.int64)


def _init_root_processes(bags: MultisetBatch, seed: int) -> _Processes:
    """Create one process per range (0, 1], (1, 2], (2, 4], (4, 8], ... that overlaps an element's weight."""
    n_ranges = np.frexp(bags.weights - 1)[1] + 1
    elem_idx = np.repeat(np.arange(len(n_ranges)), n_ranges)
    range_idx = positions_in_segments(n_ranges)
    starts = (1 << range_idx) >> 1
    levels = np.maximum(starts, 1)
    state = mix64(
        bags.elements[elem_idx]
        + (range_idx + 64 * seed + 1).astype(np.uint64) * HASH_STRIDE
    )
    first_point = _sample_waiting_time(mix64(state), levels)
    return _Processes(
        bags.owners[elem_idx],
        levels,
        bags.weights[elem_idx] - starts,
        first_point,
        state + HASH_STRIDE,
    )


def _split_processes(parents: _Processes) -> tuple[_Processes, _Processes]:
    """Split each process in two. A randomly chosen half inherits the next point; the other samples a later one."""
    draw = mix64(parents.state)
    levels = parents.levels // 2
    delay = _sample_waiting_time(draw, levels)
    in_lower = (draw & np.uint64(1)).astype(bool)
    lower_state = mix64(parents.state + HASH_STRIDE)
    upper_state = mix64(parents.state + HASH_STRIDE + HASH_STRIDE)
    return (
        _Processes(
            parents.bag,
            levels,
            parents.covered,
            parents.time + delay * ~in_lower,
            lower_state,
        ),
        _Processes(
            parents.bag,
            levels,
            parents.covered - levels,
            parents.time + delay * in_lower,
            upper_state,
        ),
    )


def _update_signatures(leaves: _Processes, signatures: np.ndarray) -> _Processes:
    """Update `signatures` in place with the next points of single-level processes and return the advanced processes."""
    n_hashes = signatures.shape[1]
    n_points = np.clip(_POINTS_PER_STEP // max(len(leaves.bag), 1), 1, n_hashes)
    states = leaves.state + np.arange(n_points, dtype=np.uint64)[:, None] * HASH_STRIDE
    draws = mix64(states)
    waits = _sample_waiting_time(draws, 1)
    next_times = leaves.time + (np.cumsum(waits, axis=0) if n_points > 1 else waits)
    slots = (draws.view(np.int64) & 0xFFFFFF) * n_hashes >> 24
    np.minimum.at(
        signatures.reshape(-1),
        (leaves.bag * n_hashes + slots).ravel(),
        (next_times - waits).ravel(),
    )
    return leaves._replace(time=next_times[-1], state=states[-1] + HASH_STRIDE)


def _sample_waiting_time(draws: np.ndarray, rate: np.ndarray | int) -> np.ndarray:
    """Sample exponentially distributed waiting times, in ticks, from the upper 40 bits of each draw."""
    uniform = ((draws >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
    return (np.log(uniform) * (-_TICKS_PER_UNIT / rate)).astype(np.int64)
