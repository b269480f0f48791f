"""Cuckoo filters (Fan et al., 2014) over 128-bit digests, stored as one small filter per DataFrame row.

The first four bytes of a digest determine its shard. Later bytes determine its 16-bit fingerprint and primary bucket,
from which the alternate bucket is derived. A filter can store the same fingerprint multiple times and never
undercounts: the count reported for a digest is at least its number of insertions minus deletions.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, substring

from stayflow.llm.groups import count_blocks, with_block_count
from stayflow.operators.joins import explode_salts, deterministic_salt
from stayflow.scratch import materialize

DIGEST_BYTES = 16
BUCKET_SLOTS = 4
SHARD_BUCKETS = 4096

_INITIAL_LOAD_FACTOR = 0.5
_MAX_KICKS = 500
_PROBES_PER_BLOCK = 50_000
_SHARD_SCHEMA = "shard long, slots binary"


class CuckooFilter:
    """Filter for a single shard. Each slot holds a fingerprint, or 0 if empty. Methods are vectorized over digests."""

    def __init__(self, slots: bytes | None = None) -> None:
        flat_slots = (
            np.zeros(SHARD_BUCKETS * BUCKET_SLOTS, "<u2")
            if slots is None
            else np.frombuffer(slots, "<u2")
        )
        self.slots = flat_slots.reshape(SHARD_BUCKETS, BUCKET_SLOTS).copy()

    def copies(self, digests: np.ndarray) -> np.ndarray:
        """Count the occurrences of each digest's fingerprint in its two candidate buckets."""
        fingerprints, buckets = _get_fingerprints_and_buckets(digests)
        candidates = np.hstack(
            [
                self.slots[buckets],
                self.slots[_get_alternate_bucket(buckets, fingerprints)],
            ]
        )
        return (candidates == fingerprints[:, None]).sum(axis=1)

    def insert(self, digests: np.ndarray) -> bool:
        """Insert one copy of each digest. Return False on overflow, in which case the filter must be discarded."""
        fingerprints, buckets = _get_fingerprints_and_buckets(digests)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                return True
            # Insert one fingerprint per target bucket. If the bucket is full, evict an entry and retry it next round.
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[targets] == 0
            slot = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), rng.integers(BUCKET_SLOTS)
            )
            self.slots[targets, slot], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self.slots[targets, slot],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
            buckets = _get_alternate_bucket(buckets, fingerprints)
        return not len(fingerprints)

    def delete(self, digests: np.ndarray) -> None:
        """Delete one copy of each digest. Every digest must have been inserted previously."""
        fingerprints, buckets = _get_fingerprints_and_buckets(digests)
        for fingerprint, bucket, alt_bucket in zip(
            fingerprints, buckets, _get_alternate_bucket(buckets, fingerprints)
        ):
            slots = self.slots[
                bucket if fingerprint in self.slots[bucket] else alt_bucket
            ]
            slots[slots.tolist().index(fingerprint)] = 0


@dataclass(frozen=True)
class ShardedFilter:
    """Fixed-size filters stored as (``shard``, ``slots``) rows. Scales by adding shards and is never broadcast."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, entries: DataFrame, least_shards: int = 1) -> Self:
        """Build a filter containing the given ``copies`` of each ``digest``, sized for a 50% load factor."""
        total_copies = entries.agg(F.sum("copies")).first()[0] or 0
        n_shards = max(
            least_shards,
            int(total_copies / (_INITIAL_LOAD_FACTOR * SHARD_BUCKETS * BUCKET_SLOTS))
            + 1,
        )
        empty_filter = cls(
            entries.sparkSession.createDataFrame([], _SHARD_SCHEMA).limit(0), n_shards
        )
        return empty_filter.changed(entries) or cls.build(entries, 2 * n_shards)

    def changed(self, changes: DataFrame) -> Self | None:
        """Return a new filter with ``copies`` of each ``digest`` added (deleted if negative), or None on overflow."""

        def update_shard(
            key: tuple[pa.Scalar, ...], state: pa.Table, entries: pa.Table
        ) -> pa.Table:
            shard = _deserialize_filter(state)
            digests = _digests_to_words(entries)
            copies = entries["copies"].to_numpy()
            shard.delete(digests.repeat(np.maximum(-copies, 0), axis=0))
            all_inserted = shard.insert(digests.repeat(np.maximum(copies, 0), axis=0))
            slots = pa.array(
                [shard.slots.tobytes() if all_inserted else None], pa.binary()
            )
            return pa.table({"shard": pa.array(key), "slots": slots})

        entries = changes.where("copies != 0").select(
            self._shard().alias("shard"), "digest", "copies"
        )
        by_shard = self.shards.groupBy("shard").cogroup(entries.groupBy("shard"))
        updated = materialize(by_shard.applyInArrow(update_shard, _SHARD_SCHEMA))
        return (
            type(self)(updated, self.n_shards)
            if updated.where("slots IS NULL").isEmpty()
            else None
        )

    def may_hold(self, df: DataFrame, copies: int) -> DataFrame:
        """Return the rows whose ``digest`` may occur at least ``copies`` times in the filter.

        There are no false negatives, and the false positive rate is about 1 in 10,000. To handle skew from hot
        digests, each shard's rows are salted into blocks and its filter is replicated to every block.
        """
        columns = df.columns

        def filter_probes(state: pa.Table, probes: pa.Table) -> pa.Table:
            return probes.select(columns).filter(
                _deserialize_filter(state).copies(_digests_to_words(probes)) >= copies
            )

        probes = df.withColumn("shard", self._shard())
        counts = count_blocks(probes, ["shard"], _PROBES_PER_BLOCK)
        n_blocks = col("n_blocks")
        probes = with_block_count(probes, counts, ["shard"], columns).withColumn(
            "block", deterministic_salt(n_blocks, columns)
        )
        filters = with_block_count(
            self.shards, counts, ["shard"], ["shard"]
        ).withColumn("block", explode_salts(n_blocks))
        by_block = filters.groupBy("shard", "block").cogroup(
            probes.groupBy("shard", "block")
        )
        return by_block.applyInArrow(filter_probes, df.schema)

    def _shard(self) -> Column:
        return (
            conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long") % self.n_shards
        )


def _deserialize_filter(state: pa.Table) -> CuckooFilter:
    return CuckooFilter(state["slots"][0].as_py() if len(state) else None)


def _digests_to_words(table: pa.Table) -> np.ndarray:
    """Convert the ``digest`` column to an array with one row of 16-bit words per digest."""
    return np.frombuffer(b"".join(table["digest"].to_numpy()), "<u2").reshape(
        -1, DIGEST_BYTES // 2
    )


def _get_fingerprints_and_buckets(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(digests[:, 2], 1), digests[:, 3].astype(np.int64) % SHARD_BUCKETS


def _get_alternate_bucket(buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Return the alternate buckets. The XOR offset is never 0, so the buckets differ and nothing is double-counted."""
    return buckets ^ (
        fingerprints.astype(np.int64) * 0x5BD1E995 % (SHARD_BUCKETS - 1) + 1
    )
