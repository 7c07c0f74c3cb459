"""Find hash buckets with multiple distinct members when most buckets are singletons.

An entry is a pair of 64-bit integers: a bucket and a member. Entries are packed into one binary
value per shard, which is much cheaper to shuffle than one row per entry.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimlake.llm.arrays import mix64, offsets_to_run_ids, run_offsets, run_start_mask
from claimlake.llm.tasks import Batches, coalesce_batches, map_batches
from claimlake.runtime.sizes import shuffle_partitions

# A task loads one shard at a time, so only a fraction of a shuffle partition is in memory.
_SHARDS_PER_PARTITION = 8
_ENTRIES_PER_BATCH = 1 << 20

# Maximum members per batch sent to a bucket's primary shard: enough to show that the bucket has more than two.
_REPRESENTATIVES_PER_BUCKET = 3

BucketEntries = tuple[np.ndarray, np.ndarray]


def find_shared_buckets(
    df: DataFrame, extract_entries: Callable[[Batches], Iterator[BucketEntries]]
) -> DataFrame:
    """Return ``bucket`` and ``member`` for every entry in a bucket with multiple members. Buckets must be hashes.

    Following ``leader`` links from any member leads to the bucket's smallest member, and ``is_pair``
    marks buckets with exactly two. A member may appear twice. Regardless of bucket size, no task
    receives more than three of a bucket's members per million entries.
    """
    num_shards = _SHARDS_PER_PARTITION * shuffle_partitions(df.sparkSession)

    def shard_entries(batches: Batches) -> Iterator[tuple]:
        return (
            _partition_by_shard(*batch, num_shards)
            for batch in coalesce_batches(extract_entries(batches), _ENTRIES_PER_BATCH)
        )

    by_shard = map_batches(df, shard_entries, "shard long, entries binary").groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        _drop_singleton_buckets,
        "bucket long, member long, leader long, is_pair boolean",
    )


def _frequent_bucket_mask(buckets: np.ndarray, min_count: int) -> np.ndarray:
    """Flag buckets occurring at least ``min_count`` times, with a few false positives. Much faster than sorting."""
    slots = buckets >> 8 & (1 << len(buckets).bit_length() + 1) - 1
    return np.bincount(slots)[slots] >= min_count


def _sort_and_deduplicate(
    buckets: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct entries, with the start index and size of each entry's bucket."""
    order = np.lexsort((members, buckets))
    order = order[run_start_mask(buckets[order], members[order])]
    offsets = run_offsets(buckets[order])
    return (
        buckets[order],
        members[order],
        offsets[offsets_to_run_ids(offsets)],
        np.diff(offsets)[offsets_to_run_ids(offsets)],
    )


def _partition_by_shard(
    buckets: np.ndarray, members: np.ndarray, num_shards: int
) -> tuple[np.ndarray, list[bytes]]:
    """Hash-partition entries into shards, salting large buckets to limit skew.

    A large bucket sends a few representatives to its primary shard, and all of its members to a
    shard chosen using its smallest member as the salt.
    """
    is_hot = _frequent_bucket_mask(buckets, _REPRESENTATIVES_PER_BUCKET + 1)
    hot_buckets, hot_members, bucket_starts, sizes = _sort_and_deduplicate(
        buckets[is_hot], members[is_hot]
    )
    is_representative = (
        np.arange(len(hot_buckets)) - bucket_starts < _REPRESENTATIVES_PER_BUCKET
    )
    is_salted = sizes > _REPRESENTATIVES_PER_BUCKET
    shard_keys = np.concatenate(
        [
            buckets[~is_hot],
            hot_buckets[is_representative],
            (hot_buckets ^ hot_members[bucket_starts])[is_salted],
        ]
    )
    entries = np.column_stack(
        [
            shard_keys,
            np.concatenate(
                [
                    members[~is_hot],
                    hot_members[is_representative],
                    hot_members[is_salted],
                ]
            ),
        ]
    )
    entries[len(shard_keys) - np.count_nonzero(is_salted) :, 0] = hot_buckets[is_salted]

    shard_ids = (mix64(shard_keys.view(np.uint64)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = run_offsets(shard_ids[order])[:-1]
    chunks = np.split(entries.take(order, axis=0), shard_starts[1:])
    return shard_ids[order[shard_starts]].astype(np.int64), [
        chunk.tobytes() for chunk in chunks
    ]


def _drop_singleton_buckets(shard: pa.Table) -> pa.Table:
    entries = np.frombuffer(
        b"".join(shard["entries"].to_pylist()), dtype=np.int64
    ).reshape(-1, 2)
    buckets, members, bucket_starts, sizes = _sort_and_deduplicate(
        *entries[_frequent_bucket_mask(entries[:, 0], 2)].T
    )
    candidates = pa.table(
        {
            "bucket": buckets,
            "member": members,
            "leader": members[bucket_starts],
            "is_pair": sizes == 2,
        }
    )
    return candidates.filter(sizes > 1)
