"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Equally weighted shards get the same number of lookup table slots, to within one. Adding or removing a shard
reassigns few slots among the other shards, so most rows keep their assignment.
"""

import heapq
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from loadwarden.functions.names import column
from loadwarden.llm.rows import wrap_rows, unwrap_rows

DEFAULT_SLOTS = 65_537
# The lookup table is broadcast, so cap its size regardless of data volume.
MAX_SLOTS = 1 << 22

ShardSpec = int | Sequence[str] | Mapping[str, float]


def build_lookup_table(
    shards: ShardSpec, slots: int = DEFAULT_SLOTS
) -> list[int] | list[str]:
    """Build the slot-to-shard table. ``shards`` is a count (ids start at 0), a list of names, or weights by name.

    Each shard name is hashed to an offset and a step, which define its slot preference order. ``slots`` must be
    prime so that any step visits every slot. Shards claim their next free slot in weighted round-robin order.
    Keep ``slots`` fixed for the lifetime of a corpus, at roughly 100 times the shard count or more.
    """
    shard_names = range(shards) if isinstance(shards, int) else sorted(shards)
    weights = [
        shards[name] if isinstance(shards, Mapping) else 1 for name in shard_names
    ]
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime number of at most {MAX_SLOTS}")
    if not 0 < len(set(shard_names)) == len(shard_names) <= slots or not all(
        weight > 0 for weight in weights
    ):
        raise ValueError(f"give 1 to {slots} different shards, with positive weights")

    next_slots = [
        xxhash.xxh64_intdigest(str(name).encode(), 0) % slots for name in shard_names
    ]
    steps = [
        xxhash.xxh64_intdigest(str(name).encode(), 1) % (slots - 1) + 1
        for name in shard_names
    ]
    lookup_table = [None] * slots
    shard_heap = [(0.0, shard_index, 0) for shard_index in range(len(shard_names))]
    for _ in range(slots):
        _, shard_index, num_assigned = shard_heap[0]
        while lookup_table[next_slots[shard_index]] is not None:
            next_slots[shard_index] = (
                next_slots[shard_index] + steps[shard_index]
            ) % slots
        lookup_table[next_slots[shard_index]] = shard_names[shard_index]
        heapq.heapreplace(
            shard_heap,
            ((num_assigned + 1) / weights[shard_index], shard_index, num_assigned + 1),
        )
    return lookup_table


def assign_shards(
    df: DataFrame,
    shards: ShardSpec,
    key_columns: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a ``slot`` column (a hash of the row's key) and the corresponding ``shard``, without a shuffle.

    Assignment depends only on the key, not the text. Rows with equal keys, including null keys, go to the same
    shard; add another key column to spread them out. Empty input produces an empty result.
    """
    lookup_table = pa.table(
        {
            "slot": pa.array(range(slots), pa.int32()),
            "shard": build_lookup_table(shards, slots),
        }
    )
    # Hash keys as strings so that widening an id's type does not change shard assignments.
    key_hash = xxhash64(*(column(name).cast("string") for name in key_columns))
    with_slot_df = wrap_rows(df, pmod(key_hash, lit(slots)).cast("int").alias("slot"))
    sharded_df = with_slot_df.join(
        broadcast(df.sparkSession.createDataFrame(lookup_table)), "slot"
    )
    return unwrap_rows(sharded_df, {"slot": col("slot"), "shard": col("shard")})


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new folder and return each shard's row count as ``rows``.

    A shard that is too large for one task is split across several.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)
    return written_df.groupBy("shard").agg(count("*").alias("rows"))
