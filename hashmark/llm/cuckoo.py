"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over 64-bit hashes, for one shard of keys."""

import numpy as np

NUM_BUCKETS = 1 << 14
SLOTS_PER_BUCKET = 4
# Target number of keys per filter. Insertions start to fail near a 95% load factor.
CAPACITY = NUM_BUCKETS * SLOTS_PER_BUCKET * 4 // 5
MAX_EVICTIONS = 200


class CuckooFilter:
    """An approximate set of hashes with deletion, no false negatives and a false positive rate of about 1 in 10,000.

    Fingerprints that cannot be placed in a slot go to an exact overflow list, so insertion never fails.
    """

    def __init__(self, serialized: bytes | None = None):
        buffer = np.frombuffer(
            serialized or bytes(2 * NUM_BUCKETS * SLOTS_PER_BUCKET), "<u2"
        )
        self._table = (
            buffer[: NUM_BUCKETS * SLOTS_PER_BUCKET]
            .reshape(NUM_BUCKETS, SLOTS_PER_BUCKET)
            .copy()
        )
        self._overflow: list[int] = (
            buffer[NUM_BUCKETS * SLOTS_PER_BUCKET :].view("<u4").tolist()
        )

    def to_bytes(self) -> bytes:
        return self._table.tobytes() + np.array(self._overflow, "<u4").tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        buckets, fingerprints = _bucket_and_fingerprint(hashes)
        slots = np.hstack(
            [
                self._table[buckets],
                self._table[_alternate_bucket(buckets, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1) | np.isin(
            _overflow_key(buckets, fingerprints), self._overflow
        )

    def insert(self, hashes: np.ndarray) -> None:
        for bucket, fingerprint in np.column_stack(
            _bucket_and_fingerprint(hashes)
        ).tolist():
            for eviction in range(MAX_EVICTIONS):
                if self._replace(bucket, fingerprint, 0, fingerprint):
                    break
                slot = (fingerprint + eviction) % SLOTS_PER_BUCKET
                self._table[bucket, slot], fingerprint = fingerprint, int(
                    self._table[bucket, slot]
                )
                bucket = _alternate_bucket(bucket, fingerprint)
            else:
                self._overflow.append(int(_overflow_key(bucket, fingerprint)))

    def remove(self, hashes: np.ndarray) -> None:
        """Remove previously inserted hashes. Removing a non-member could delete another key's fingerprint."""
        for bucket, fingerprint in np.column_stack(
            _bucket_and_fingerprint(hashes)
        ).tolist():
            if not self._replace(bucket, fingerprint, fingerprint, 0):
                self._overflow.remove(_overflow_key(bucket, fingerprint))

    def _replace(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        """Replace one occurrence of ``old`` with ``new`` in either candidate bucket. Return whether it was found."""
        for candidate in (bucket, _alternate_bucket(bucket, fingerprint)):
            slots = self._table[candidate].tolist()
            if old in slots:
                self._table[candidate, slots.index(old)] = new
                return True
        return False


def _bucket_and_fingerprint(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's primary bucket and fingerprint. Fingerprints are nonzero because 0 marks an empty slot."""
    return hashes % NUM_BUCKETS, (hashes >> 32) % 0xFFFF + 1


def _alternate_bucket(bucket, fingerprint):
    return (bucket ^ (fingerprint * 0x9E3779B1 >> 16)) % NUM_BUCKETS


def _overflow_key(bucket, fingerprint):
    """Return the overflow list key, which is the same for both candidate buckets."""
    return (
        np.minimum(bucket, _alternate_bucket(bucket, fingerprint)) << 16 | fingerprint
    )
