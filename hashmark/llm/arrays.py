"""NumPy views of Arrow string batches, for use on executors. Inputs must not contain nulls.

A batch is stored as one flat array plus ``offsets``: text ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_WHITESPACE = b" \t\n\v\f\r"
# Standard 64-bit Fibonacci hashing multiplier, whose multiples are the most evenly distributed.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
NGRAMS_AT_ONCE = 1 << 16


class TokenizedBatch(NamedTuple):
    """A batch's word tokens as indices into ``vocabulary``, with each token's byte range in the batch."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. Sorting is several times faster than the hash-based ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def build_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. The input must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with pseudorandom output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_object_array(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow strings or bytes to a NumPy object array. Much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the batch's UTF-8 bytes, and the row offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_character_starts(data: np.ndarray) -> np.ndarray:
    """Return the index of the first byte of each UTF-8 character."""
    return np.flatnonzero((data & 0xC0) != 0x80)


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the batch into a flat array of code points and its row offsets."""
    code_points = np.frombuffer(
        str(get_utf8_buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def iter_batch_slices(
    texts: pa.Array, max_bytes: int, max_rows: int
) -> Iterator[slice]:
    """Yield consecutive slices within the byte and row limits. An oversized text gets its own slice."""
    offsets, start = get_utf8_buffers(texts)[1], 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(start + 1, min(byte_limit_stop, start + max_rows))
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array, separators: bytes) -> TokenizedBatch:
    """Lowercase ASCII letters and tokenize on runs of the ASCII ``separators``."""
    data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(raw_bytes.translate(None, separators), np.uint8)
    words = build_string_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedBatch(
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        words.dictionary,
        starts,
        ends,
    )


def hash_character_ngrams(
    texts: pa.Array, orders: Sequence[int], hash_bits: int
) -> Iterator[np.ndarray]:
    """Yield ``row << hash_bits | hash`` for each character n-gram of the lowercased texts, in bounded chunks.

    Each text is padded with a space at both ends, and control characters count as spaces. N-grams that
    extend past the end of a text get hash 0. The batch may have at most ``2 ** (63 - hash_bits)`` rows.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    code_points, offsets = decode_code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    for start in range(0, len(code_points), NGRAMS_AT_ONCE):
        size = min(NGRAMS_AT_ONCE, len(code_points) - start)
        window = np.pad(
            np.maximum(
                code_points[start : start + size + max(orders)], np.uint64(ord(" "))
            ),
            (0, max(orders)),
        )
        bounds = np.clip(offsets - start, 0, size)
        row_prefixes = np.repeat(np.arange(len(texts)) << hash_bits, np.diff(bounds))
        hash_state = np.zeros(size, np.uint64)
        for order in range(1, max(orders) + 1):
            hash_state += window[order - 1 : order - 1 + size]
            hash_state *= GOLDEN_RATIO
            if order in orders:
                hashes = (hash_state >> np.uint64(64 - hash_bits)).view(np.int64)
                invalid_starts = np.clip(
                    offsets[1:] - start - order + 1, bounds[:-1], bounds[1:]
                )
                hashes[concat_ranges(invalid_starts, bounds[1:] - invalid_starts)] = 0
                hashes |= row_prefixes
                yield hashes
