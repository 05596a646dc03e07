"""Pairwise comparison within bounded-size tiles: screening by sketch, then verification on full shingle sets.

A tile lists the members of one or two blocks, sorted by ``block``. A two-block tile yields cross-block
pairs, and a single-block tile yields all pairs. Pairs are generated in batches and never leave the task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hashmark.llm import arrays, set_sketch

PAIRS_PER_BATCH = 20_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``percent``. The default bands give a false-negative rate of 2e-6 at 75% similarity and 5e-9 at 80%.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_registers: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def screen_candidates(tiles: pa.RecordBatch, config: SimilarityConfig) -> pa.Array:
    """Return a mask of the tile members in at least one candidate pair, based on ``registers`` and ``size``."""
    members = tiles["members"].flatten()
    registers = (
        arrays.get_utf8_buffers(members.field("registers"))[0]
        .view(set_sketch.REGISTER_DTYPE)
        .reshape(len(members), -1)
    )
    is_candidate = np.zeros(len(members), bool)
    for left, right in _iter_candidate_pairs(
        tiles, registers, members.field("size").to_numpy(), config
    ):
        is_candidate[left] = is_candidate[right] = True
    return pa.array(is_candidate)


def verify_candidates(
    tiles: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting components whose members have near-duplicate ``text``."""
    members = tiles["members"].flatten()
    components = members.field("component").to_numpy().copy()
    shingles, offsets = set_sketch.build_shingle_sets(
        members.field("text"), config.shingle_words
    )
    registers = set_sketch.build_sketches(shingles, offsets, config.registers)
    sizes = np.diff(offsets)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    member_by_shingle = np.full(len(shingle_ids), -1)

    for left, right in _iter_candidate_pairs(tiles, registers, sizes, config):
        group_starts = np.flatnonzero(arrays.run_start_mask(left))
        for member, candidates in zip(
            left[group_starts], np.split(right, group_starts[1:])
        ):
            candidates = candidates[components[candidates] != components[member]]
            member_by_shingle[shingle_ids[offsets[member] : offsets[member + 1]]] = (
                member
            )
            is_shared = (
                member_by_shingle[
                    shingle_ids[
                        arrays.concat_ranges(offsets[candidates], sizes[candidates])
                    ]
                ]
                == member
            )
            intersection_sizes = np.diff(
                arrays.lengths_to_offsets(is_shared)[
                    arrays.lengths_to_offsets(sizes[candidates])
                ]
            )
            is_similar = 100 * intersection_sizes >= config.percent * (
                sizes[member] + sizes[candidates] - intersection_sizes
            )
            for component in arrays.distinct(components[candidates[is_similar]]):
                yield int(components[member]), int(component)
                components[components == component] = components[member]


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
    registers: np.ndarray,
    sizes: np.ndarray,
    config: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cross-component pairs that pass the size and sketch filters and did not collide in an earlier band."""
    components = tiles["members"].flatten().field("component").to_numpy()
    bands = tiles["band"].to_numpy()[tiles["members"].value_parent_indices().to_numpy()]
    for left, right in _iter_tile_pairs(tiles):
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        mask = (components[left] != components[right]) & (
            100 * min_sizes >= config.percent * max_sizes
        )
        left, right = left[mask], right[mask]

        estimate = set_sketch.JointEstimate(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        mask = estimate.may_reach(config.percent / 100)
        left, right = left[mask], right[mask]

        register_matches = (registers[left] == registers[right]).reshape(
            -1, config.bands, config.band_registers
        )
        mask = register_matches.all(axis=2).argmax(axis=1) >= bands[left]
        yield left[mask], right[mask]


def _iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of all tiles in batches, as indices into the flattened ``members`` column."""
    tile_ids = tiles["members"].value_parent_indices().to_numpy()
    block_keys = tile_ids << 32 | tiles["members"].flatten().field("block").to_numpy()
    second_block_keys = tile_ids << 32 | tiles["second"].to_numpy()[tile_ids]
    member_indices = np.arange(len(tile_ids))
    right_starts = np.maximum(
        member_indices + 1, np.searchsorted(block_keys, second_block_keys)
    )
    pair_counts = np.searchsorted(tile_ids, tile_ids, "right") - right_starts
    batch_ids = arrays.lengths_to_offsets(pair_counts)[:-1] // PAIRS_PER_BATCH
    for left_indices in np.split(
        member_indices, np.flatnonzero(arrays.run_start_mask(batch_ids))[1:]
    ):
        yield np.repeat(left_indices, pair_counts[left_indices]), arrays.concat_ranges(
            right_starts[left_indices], pair_counts[left_indices]
        )
