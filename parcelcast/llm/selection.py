"""Filter documents by a table of ids while shuffling as little text as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

from parcelcast import limits
from parcelcast.sources.scratch import stored

# Maximum size of the Bloom filter in 64-bit words, regardless of the number of ids.
_FILTER_WORDS = 2**20
# Upper bound on the size of one id in a broadcast hash table.
_BYTES_PER_ID = 48


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return all documents whose ``doc_id`` is in ``ids``, plus false positives, without shuffling them.

    Uses a broadcast single-hash Bloom filter of bounded size. The false positive rate grows with the
    number of ids, so callers must apply an exact filter afterwards.
    """
    word_index = pmod(xxhash64(col("doc_id").cast("long")), _FILTER_WORDS)
    bit_mask = expr(
        "shiftleft(1L, int(shiftrightunsigned(xxhash64(bigint(doc_id)), 58)))"
    )
    bloom_filter = ids.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(bit_mask) != 0
    )
    return docs.join(broadcast(bloom_filter), is_bit_set, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join documents to ``ids`` on ``doc_id``, broadcasting the ids if they fit the size limit."""
    excluded_ids = stored(ids.selectExpr("doc_id AS unwanted_id"), "unwanted")
    if excluded_ids.count() * _BYTES_PER_ID <= limits.BROADCAST_BYTES.read(
        docs.sparkSession
    ):
        excluded_ids = broadcast(excluded_ids)
    return docs.join(
        excluded_ids,
        docs["doc_id"].eqNullSafe(excluded_ids["unwanted_id"]),
        "left_anti",
    )
