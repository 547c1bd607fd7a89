"""Exact de-duplication of an incoming batch against an immutable snapshot.

The snapshot keeps one row per distinct text digest, and one static binary-fuse filter
per bucket of digests (about 9 bits a digest). Incoming digests meet the small filters
first; only those that pass are joined with the snapshot's exact buckets. Duplicates
inside the batch are grouped on their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.wordhash import mix

#: Distinct digests that share a filter, on average.
BUCKET_SIZE = 5_000


def normalised(text: str | Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


class FuseFilter:
    """A binary-fuse filter: set membership at 8 bits a slot, one in 256 false positives."""

    def __init__(self, slots: np.ndarray, seed: int, segment: int):
        self.slots, self.seed, self.segment = slots, seed, segment

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        h = mix(keys + np.uint64(seed))
        span, mask = np.uint64(size - 2 * segment), np.uint64(segment - 1)
        first = ((h >> np.uint64(32)) * span) >> np.uint64(32)
        second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
        third = (first + np.uint64(2 * segment)) ^ (h & mask)
        prints = ((h ^ (h >> np.uint64(32))) & np.uint64(0xFF)).astype(np.uint8)
        return np.stack([first, second, third]).astype(np.int64), prints

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys, n = np.unique(keys), 0
        n = max(len(keys), 2)
        segment = min(1 << 18, 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25)))
        wide = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        size = (max(1, math.ceil(n * wide / segment) - 2) + 2) * segment
        for seed in range(1, 1000):
            places, prints = cls._places(keys, seed, segment, size)
            count = np.bincount(places.ravel(), minlength=size)
            owners = np.zeros(size, dtype=np.int64)
            for row in places:  # the xor of the keys at a slot names the last one left
                np.bitwise_xor.at(owners, row, np.arange(len(keys)))
            rounds, left = [], len(keys)
            single = np.flatnonzero(count == 1)
            while len(single):
                gone, at = np.unique(owners[single], return_index=True)
                rounds.append((gone, single[at]))
                left -= len(gone)
                touched = places[:, gone]
                for row in touched:
                    np.subtract.at(count, row, 1)
                    np.bitwise_xor.at(owners, row, gone)
                touched = np.unique(touched)
                single = touched[count[touched] == 1]
            if not left:
                slots = np.zeros(size, dtype=np.uint8)
                for gone, own in reversed(rounds):
                    three = places[:, gone]
                    slots[own] = prints[gone] ^ slots[three[0]] ^ slots[three[1]] ^ slots[three[2]]
                return cls(slots, seed, segment)
        raise RuntimeError("no filter seed works for these keys")

    def contains(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, len(self.slots))
        return (self.slots[places[0]] ^ self.slots[places[1]] ^ self.slots[places[2]]) == prints


def digest_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct digest: `digest`, its smallest `keep_id` and `group_size`."""
    return docs.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.withColumn("key", key).withColumn("bucket", F.pmod(F.xxhash64(F.lit("bucket"), "key"), F.lit(buckets)))


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """A static filter per bucket of the snapshot's digests."""

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        f = FuseFilter.build(table["key"].to_numpy().view(np.uint64))
        return pa.table({"bucket": [key[0].as_py()], "slots": [f.slots.tobytes()], "seed": [f.seed], "segment": [f.segment]})

    return _bucketed(snapshot, buckets).select("bucket", "key").groupBy("bucket").applyInArrow(
        build, "bucket long, slots binary, seed long, segment long"
    )


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The incoming digest groups with `maybe`: whether the snapshot may hold them."""

    def test(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        keys = left["key"].to_numpy().view(np.uint64)
        hit = np.zeros(len(keys), dtype=bool)
        for row in right.to_pylist():
            hit |= FuseFilter(np.frombuffer(row["slots"], np.uint8), row["seed"], row["segment"]).contains(keys)
        return pa.table({"digest": left["digest"], "keep_id": left["keep_id"], "group_size": left["group_size"], "maybe": hit})

    # Digests are distinct here and buckets follow their number, so a group stays small.
    return _bucketed(incoming, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(
        test, "digest binary, keep_id long, group_size long, maybe boolean"
    )


def deduplicate(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """Which rows of both tables stay: `doc_id`, `keep_id`, `group_size`, `kept`, `digest`.

    Texts are equal when their normalised forms have the same SHA-256 digest, compared
    byte by byte. Of equal texts the snapshot's smallest doc_id stays, else the batch's.
    Null texts count as empty. Rows without a doc_id are counted and never stay, unless
    their whole group has none: then keep_id is null and all of them stay. Either table
    may be empty; other columns are ignored.
    """
    digest = F.unhex(F.sha2(normalised("text"), 256)).alias("digest")
    # Written once, since the snapshot's groups, the batch's groups and the rows all use it.
    rows = (
        snapshot.select("doc_id", digest, F.lit(False).alias("fresh"))
        .unionByName(incoming.select("doc_id", digest, F.lit(True).alias("fresh")))
        .checkpoint()
    )
    known, batch = digest_groups(rows.where("not fresh")), digest_groups(rows.where("fresh"))
    buckets = max(1, rows.count() // BUCKET_SIZE)
    screened = screen(batch, snapshot_filters(known, buckets), buckets)
    old = known.select("digest", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size"))
    again = screened.where("maybe").join(old, "digest", "left")
    batch_classes = again.unionByName(screened.where("not maybe"), allowMissingColumns=True)
    classes = (
        batch_classes.select(
            "digest", F.coalesce("old_id", "keep_id").alias("keep_id"), (F.col("group_size") + F.coalesce("old_size", F.lit(0))).alias("group_size")
        )
        .unionByName(known)
        .groupBy("digest")  # a snapshot digest seen again has the larger count
        .agg(F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    )
    return rows.join(classes, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
