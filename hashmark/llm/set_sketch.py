"""Word shingles and their SetSketch (Ertl, 2021), for a batch of texts inside a task.

Every element draws an exponential value per register. A register keeps the least value over the set,
truncated to an exponentially spaced scale on which less is higher. Two sketches agree in a register
about as often as the sets' Jaccard similarity, and their greater registers sketch the union.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from hashmark.llm import arrays

# With 16-bit registers, this base and rate cover sets of 1 to 10^18 elements.
BASE, RATE = 1.001, 20.0
REGISTER_DTYPE = np.dtype("<u2")
# A pair is given up only if its log-likelihood at the threshold is this far below the best: five standard errors.
REJECTION_THRESHOLD = 12.5

_SETS_PER_BATCH = 32


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's runs of ``width`` words, and their offsets.

    A text with fewer words has its whole sequence as one shingle, and a text without words has none.
    """
    words = arrays.split_words(texts, arrays.ASCII_WHITESPACE)
    spellings = arrays.to_object_array(words.vocabulary.cast(pa.large_binary()))
    hashes = np.fromiter(map(xxh3_64_intdigest, spellings), np.uint64, len(spellings))[
        words.ids
    ]
    padded = np.insert(hashes, np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for ahead in range(width):
        shingles *= arrays.GOLDEN_RATIO
        shingles += padded[ahead : ahead + len(shingles)]

    sizes = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(sizes))
    stops = starts + np.maximum(sizes - width + 1, sizes > 0)
    sets = [arrays.distinct(shingles[start:stop]) for start, stop in zip(starts, stops)]
    return np.concatenate(sets), arrays.lengths_to_offsets(list(map(len, sets)))


def build_sketches(
    elements: np.ndarray, offsets: np.ndarray, registers: int
) -> np.ndarray:
    """One row of ``registers`` for each set of 64-bit ``elements``. An empty set has only zeros."""
    parts = (
        offsets[first : first + _SETS_PER_BATCH + 1]
        for first in range(0, len(offsets) - 1, _SETS_PER_BATCH)
    )
    minima = np.vstack(
        [
            _compute_register_minima(elements[part[0] : part[-1]], part, registers)
            for part in parts
        ]
    )
    levels = np.floor(1 - np.log(minima / (RATE * registers)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sketches of the unions."""
    return np.maximum(left, right)


class JointEstimate:
    """What pairs of sketches, of sets with known positive sizes, tell about each pair's Jaccard similarity.

    A register is higher on the left, higher on the right or equal according to whether the least
    value of the union belongs to the left set alone, to the right alone or to both. At this base
    the truncation changes those chances by under 0.1%, and so the likelihood has a closed-form maximum.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        higher = np.count_nonzero(left > right, axis=1)
        lower = np.count_nonzero(left < right, axis=1)
        equal = left.shape[1] - higher - lower
        u = left_sizes / (left_sizes + right_sizes)
        v = right_sizes / (left_sizes + right_sizes)
        self._counts = np.array([higher, lower, equal])
        self._shares = (u, v)

        squared = left.shape[1] * u * v
        linear = u * u * (equal + lower) + v * v * (equal + higher)
        root = np.sqrt(np.maximum(linear * linear - 4 * squared * equal * u * v, 0))
        self.similarity: np.ndarray = (linear - root) / (2 * squared)

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        u, v = self._shares
        chances = np.array([u - v * similarity, v - u * similarity, similarity])
        return (self._counts * np.log(np.maximum(chances, 1e-12))).sum(axis=0)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Whether the sizes allow a similarity of ``threshold``, and the likelihood ratio leaves it credible."""
        is_possible = (
            np.minimum(*self._shares) >= threshold * np.maximum(*self._shares) - 1e-12
        )
        at_threshold = self.log_likelihood(np.maximum(self.similarity, threshold))
        return is_possible & (
            self.log_likelihood(self.similarity) - at_threshold <= REJECTION_THRESHOLD
        )


def _compute_register_minima(
    elements: np.ndarray, offsets: np.ndarray, registers: int
) -> np.ndarray:
    """Each element emits its values in rising order, each to a random register, until none could be lowered.

    That is a Poisson process, so the first value per register is exponential and independent of the
    others. A large set needs little more than one value per element.
    """
    minima = np.full((len(offsets) - 1, registers), np.inf)
    rows = arrays.offsets_to_row_indices(offsets)
    latest = np.zeros(len(elements))
    emitted = 0
    seeds = arrays.mix64(elements)
    while len(seeds):
        turns = np.arange(emitted + 1, emitted + emitted // 2 + 2, dtype=np.uint64)
        bits = arrays.mix64(seeds + arrays.GOLDEN_RATIO * turns[:, None]).view(np.int64)
        targets = rows * registers + ((bits & 0xFFFFFF) * registers >> 24)
        values = latest - np.log(
            (((bits >> 24) & 0xFFFFFFFFFF) + 0.5) / 2**40
        ).cumsum(axis=0)
        np.minimum.at(minima.ravel(), targets.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[rows])
        seeds = seeds[active]
        rows = rows[active]
        latest = values[-1, active]
        emitted = emitted + len(turns)
    return minima
