"""Deal rows to shards by jump consistent hashing, with built-in Spark functions only.

A key jumps through the shards 0, 1, 2, ...: from shard b it goes to the shard
floor((b + 1) / u), u being a random number between 0 and 1 that key and b decide. The last
shard it visits before leaving the range is its own. When a shard is appended, a key
either stays or jumps into the new shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered together when slots are given out.
CELL_ROWS = 1000


def jump_shard(key: str, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of the values of column ``key``; nulls share one."""
    draw = f"(shiftrightunsigned(xxhash64(`{key}`, state.next), 33) + 1) / 2147483648D"
    step = f"cast(floor((state.next + 1) / ({draw})) as long)"
    return F.expr(
        f"""aggregate(
          sequence(1, {shards}),
          named_struct('shard', 0L, 'next', 0L),
          (state, _) -> if(state.next < {shards}, named_struct('shard', state.next, 'next', {step}), state),
          state -> cast(state.shard as int))"""
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give every document a shard and a slot in it.

    Reads ``doc_id`` and ``text``. Returns ``doc_id``, ``size``, the text's UTF-8 bytes
    plus 1, ``text_crc32``, the ``law`` that decides the shard (``key``: the doc_id and
    the number of shards alone), ``shard``, ``slot``, which numbers the rows of a shard
    from 0 without gaps, and ``grown_shard``, the shard if there were one more. A null text
    counts as empty. Repeated rows get the same shard and slots of their own.

    Slots are given out in cells of about a thousand rows by the hash of the doc_id, so
    that no task has to order a whole shard.
    """
    cells = max(1, math.ceil(docs.select("doc_id").count() / shards / CELL_ROWS))
    keyed = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text").cast("long"), F.lit(0)).alias("bytes"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        jump_shard("doc_id", shards).alias("shard"),
        F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(cells)).alias("cell"),
    )
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    order = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    return (
        keyed.withColumn("place", F.row_number().over(order) - 1)
        .join(starts, ["shard", "cell"])
        .select(
            "doc_id",
            (F.col("bytes") + 1).alias("size"),
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("start") + F.col("place")).alias("slot"),
            jump_shard("doc_id", shards + 1).alias("grown_shard"),
        )
    )
