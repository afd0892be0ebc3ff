"""Placement of rows on shards through a permutation-filled lookup table.

The table has a prime number of slots.  Every shard prefers the slots in an
order of its own, a permutation given by two hashes of its name, and the
shards take turns claiming their next free slot.  Each shard so owns almost
the same number of slots, and when a shard is added or removed few rows move.
A row's place is one hash and one lookup in the broadcast table.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLOTS = 65_537             # a prime
SLOTS_PER_SHARD = 100      # at least; with more shards the table doubles


def prime_from(n: int) -> int:
    """The smallest prime that is at least ``n``."""
    while n < 2 or any(n % d == 0 for d in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot.

    ``slots`` is prime.  The size never depends on the data, and stays the same
    when a shard comes or goes unless there are very many.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be given and differ")
    size = slots
    while size < SLOTS_PER_SHARD * len(shards):
        size = prime_from(2 * size)
    names = [name.encode() for name in shards]
    at = [zlib.crc32(name) % size for name in names]
    step = [zlib.crc32(name, 1) % (size - 1) + 1 for name in names]
    owner, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def place_on_shards(docs: DataFrame, shards: list[str], key: str = "doc_id",
                    slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (its name) to every row of ``docs``.

    Rows with equal keys share a shard.  Rows without a key are spread by a
    hash of all their other columns.  Columns of ``docs`` named slot or shard
    are replaced.
    """
    owners = lookup_table(shards, slots)
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(owners)], "slot int, shard string")
    rest = [F.col(f"`{c}`") for c, kind in docs.dtypes if c != key and "map<" not in kind]
    hashed = F.when(F.col(key).isNull(), F.xxhash64(F.lit(0), *rest)).otherwise(F.xxhash64(key))
    slotted = docs.withColumn("slot", F.pmod(hashed, F.lit(len(owners))).cast("int")).drop("shard")
    return slotted.join(F.broadcast(table), "slot").select(
        *[f"`{c}`" for c in docs.columns if c not in ("slot", "shard")], "slot", "shard")


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write placed rows to one folder per shard, in files of bounded size."""
    placed.hint("rebalance", "shard").write.option("maxRecordsPerFile", rows_per_file) \
        .partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all shards in ``path``; none if no row was written."""
    return spark.read.schema(schema).parquet(path)
