"""Sharding with Maglev consistent hashing.

Each shard has its own permutation of the slots of a prime-sized lookup table, derived from its id.
Shards claim their next free slot in round-robin order, so their slot counts differ by at most one,
and adding or removing a shard reassigns few slots beyond its own (Eisenbud et al., NSDI 2016).
A row's key hashes to a slot, which the broadcast table maps to a shard in constant time.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.rows import unique_column_name
from lanewatch.sources.files import escape_glob

# This limit keeps the broadcast table below about 50 MB.
MAX_SLOTS = 1 << 20


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def slot_offset_and_step(shard: int, n_slots: int) -> tuple[int, int]:
    """Return a shard's first slot and probe step. A prime ``n_slots`` ensures full coverage."""
    digest = blake2b(str(shard).encode(), digest_size=16).digest()
    return (
        int.from_bytes(digest[:8]) % n_slots,
        int.from_bytes(digest[8:]) % (n_slots - 1) + 1,
    )


@dataclass(frozen=True)
class ShardTable:
    """A lookup table that maps each slot to a shard."""

    owners: tuple[int, ...]

    @classmethod
    def of(
        cls, shards: Iterable[int] | Mapping[int, float], n_slots: int = 65537
    ) -> "ShardTable":
        """Build a table from shard ids, or from a mapping of shard id to weight.

        Keep ``n_slots`` fixed as shards are added or removed, and at least about 100 times the
        shard count.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        )
        if not weights or min(weights.values()) <= 0:
            raise ValueError("Name at least one shard, and give each a positive weight")
        if not (len(weights) <= n_slots <= MAX_SLOTS and _is_prime(n_slots)):
            raise ValueError(
                f"n_slots must be a prime from the number of shards to {MAX_SLOTS}"
            )

        owners = [None] * n_slots
        n_free = n_slots
        max_weight = max(weights.values())
        probes = {
            shard: slot_offset_and_step(shard, n_slots) for shard in sorted(weights)
        }
        credits = dict.fromkeys(probes, 0)
        while n_free:
            for shard, (slot, step) in probes.items():
                credits[shard] += weights[shard]
                if n_free and credits[shard] >= max_weight:
                    credits[shard] -= max_weight
                    while owners[slot] is not None:
                        slot = (slot + step) % n_slots
                    owners[slot], probes[shard] = shard, (slot, step)
                    n_free -= 1
        return cls(tuple(owners))

    def moved_share(self, other: "ShardTable") -> float:
        """Return the fraction of keys reassigned by ``other``, a table of the same size."""
        pairs = zip(self.owners, other.owners, strict=True)
        return sum(old_shard != new_shard for old_shard, new_shard in pairs) / len(
            self.owners
        )

    def place(self, df: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add slot and shard columns without a shuffle, replacing any with those names.

        Keys are hashed as strings, so equal keys and duplicate rows go to the same shard regardless
        of key type, as do all null keys. All rows are preserved, and empty input gives empty output.
        """
        n_slots = len(self.owners)
        join_key = unique_column_name(df, "slot_no")
        table = pa.table(
            {join_key: range(n_slots), "shard": pa.array(self.owners, pa.int32())}
        )
        slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(n_slots))
        slotted_df = df.withColumn("slot", slot).drop("shard")
        lookup_df = F.broadcast(df.sparkSession.createDataFrame(table))
        return slotted_df.join(lookup_df, F.expr(f"slot = {join_key}"), "left").drop(
            join_key
        )

    def write(self, df: DataFrame, path: str, key: str = "doc_id") -> DataFrame:
        """Write ``df`` to a new ``path`` as Parquet partitioned by shard, and read it back.

        Large shards are split across several tasks and files.
        """
        sharded_df = self.place(df, key)
        sharded_df.hint("rebalance", "shard").write.parquet(
            path, "errorifexists", "shard", "zstd"
        )
        return df.sparkSession.read.schema(sharded_df.schema).parquet(escape_glob(path))
