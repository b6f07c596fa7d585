"""Assign documents to shards using Maglev consistent hashing (Eisenbud et al., 2016).

The lookup table depends on the shard count, not on the data. Assignment uses only built-in functions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

DEFAULT_TABLE_SIZE = 65_537
# Caps the size of the broadcast lookup table.
MAX_TABLE_SIZE = 1_048_573


def build_lookup_table(
    shard_count: int, table_size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard table. Shards claim their most preferred free slot in round-robin order.

    Slot counts therefore differ by at most one between shards. Each shard's preferences are independent,
    so most slots keep their shard when one is added, as long as ``table_size`` stays the same.
    """
    if not 1 <= shard_count <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"Expected 1 <= shard_count <= table_size <= {MAX_TABLE_SIZE}."
        )
    if table_size < 2 or any(
        table_size % n == 0 for n in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(
            "The table size must be a prime, or preferences would miss some slots."
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [
            (shard, _iter_slot_preferences(shard, table_size))
            for shard in range(shard_count)
        ]
    )
    for shard, preferences in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def assign_shards(
    docs: DataFrame,
    shard_count: int,
    *,
    key: str = "doc_id",
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Add a ``slot`` column (a hash of ``key``) and the ``shard`` it maps to, without a shuffle.

    Rows with equal keys, including nulls, get the same shard regardless of their text. Existing
    ``slot`` or ``shard`` columns are replaced. Empty input produces empty output.
    """
    shard_array = split(
        lit(",".join(map(str, build_lookup_table(shard_count, table_size)))), ","
    )
    lookup_df = docs.sparkSession.range(0, 1, 1, 1).select(
        posexplode(shard_array.cast("array<int>")).alias("slot", "shard")
    )
    docs_with_slot = docs.withColumn(
        "slot", pmod(xxhash64(key), table_size).cast("int")
    ).drop("shard")
    return docs_with_slot.join(broadcast(lookup_df), "slot").selectExpr(
        "* EXCEPT (slot, shard)", "slot", "shard"
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Large shards are split across tasks."""
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir
    )


def _iter_slot_preferences(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over a shard's slot permutation, with the start and step derived from a hash of its id."""
    start, step = divmod(
        int.from_bytes(hashlib.sha256(f"shard-{shard}".encode()).digest()),
        table_size - 1,
    )
    return (position % table_size for position in count(start % table_size, step + 1))
