"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Shards own nearly equal numbers of slots, and adding or removing one reassigns few other slots. The lookup table depends
only on the shard names and has at most ``MAX_SLOTS`` rows, so it is broadcast and assignment needs no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewright.frames import aggregate_by, listed
from aislewright.llm.documents import column

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**20


def make_shard_names(n_shards: int) -> list[str]:
    """Generate ``n_shards`` shard names. Increasing the count preserves existing names, so few rows move."""
    return [f"shard-{n:03d}" for n in range(n_shards)]


def assign_slots(shards: Iterable[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard for each slot. Shards claim their most preferred free slot round-robin, in name order."""
    names = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime up to {MAX_SLOTS}")
    if not 0 < len(names) <= slots or any("/" in name for name in names):
        raise ValueError(
            "give from one shard to as many as there are slots, and no name with a slash"
        )
    table: list[str | None] = [None] * slots
    round_robin = cycle([(name, _slot_permutation(name, slots)) for name in names])
    for name, preferences in islice(round_robin, slots):
        table[next(slot for slot in preferences if table[slot] is None)] = name
    return table


def _slot_permutation(name: str, slots: int) -> Iterator[int]:
    """Return a shard's slot preference order. The slot count is prime, so any step size visits every slot."""
    digest = sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (position % slots for position in count(offset, step))


def build_lookup_table(
    spark: SparkSession, shards: Iterable[str], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build the Maglev lookup table as a (slot, shard) DataFrame."""
    slot_owners = F.split(F.lit("/".join(assign_slots(shards, slots))), "/")
    return spark.range(1, numPartitions=1).select(
        F.posexplode(slot_owners).alias("slot", "shard")
    )


def assign_shards(
    rows: DataFrame,
    shards: Iterable[str],
    keys: Sequence[str] = ("doc_id", "text"),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns by hashing ``keys``, replacing any existing columns with those names.

    Nulls, empty and long texts hash like any other value, and duplicate rows go to the same shard. The default keys
    avoid skew when many rows share a text or an ID. Empty input returns no rows.
    """
    slot_expr = (
        f"CAST(pmod(xxhash64({listed(map(column, keys))}), {slots}) AS INT) AS slot"
    )
    data_columns = listed(map(column, rows.drop("slot", "shard").columns))
    lookup_table = F.broadcast(build_lookup_table(rows.sparkSession, shards, slots))
    return (
        rows.selectExpr(f"struct({data_columns}) AS row", slot_expr)
        .join(lookup_table, "slot")
        .select("row.*", "slot", "shard")
    )


def find_shard_moves(
    spark: SparkSession,
    old_shards: Iterable[str],
    new_shards: Iterable[str],
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Return (slot, old_shard, new_shard) for each slot that resharding reassigns."""
    old_table = build_lookup_table(spark, old_shards, slots).withColumnRenamed(
        "shard", "old_shard"
    )
    new_table = build_lookup_table(spark, new_shards, slots).withColumnRenamed(
        "shard", "new_shard"
    )
    return old_table.join(new_table, "slot").filter("old_shard <> new_shard")


def write_shards(placed: DataFrame, path: str) -> DataFrame:
    """Write ``placed`` to a new directory partitioned by shard, and return (shard, n_rows) from the written files.

    Spark splits a large shard across several tasks and files. Rows are written unchanged, preserving nulls, duplicates
    and all columns. Empty input creates a directory with no partitions and returns no rows.
    """
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return aggregate_by(
        placed.sparkSession.read.schema(placed.schema).parquet(path),
        ["shard"],
        n_rows="count(*)",
    )
