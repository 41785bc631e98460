"""Mix sources to target weights and deal the mix to output shards.

Every source gets a share of the mix in words. The hash of its doc_id puts a document into
one of many blocks of its source, so each block is a random draw of documents. The mix takes
all blocks of a source as often as its target allows, and then as many more as it still
wants. A splitting tree deals these blocks to shards: at each node a multivariate
hypergeometric draw halves the blocks of all sources, as a perfect shuffle would, so each
shard gets its exact number of blocks in a random composition, and no block goes to two
shards. Within a shard, documents are ordered by a hash.

What the mix takes of a document follows from its block alone. Only the last block of each
source, which is taken in part, has to be looked up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.llm.shingles import count_words, utf8_texts
from flightops.operators.joins import broadcast_if_small
from flightops.operators.materialize import materialize

#: Words per block on average, and how many blocks there may be before blocks grow.
BLOCK_WORDS, MOST_BLOCKS = 4096, 100_000_000
#: Running totals over the blocks of a source are taken in this many stretches first.
STRETCHES = 1024


@dataclass(frozen=True)
class MixPolicy:
    """What the mix should look like.

    Sources in the order of their names, the null source last, weigh ``weights`` in
    turn. The mix has ``volume`` times the words of all sources and takes a source at
    most ``most_passes`` times.
    """

    weights: Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    most_passes: float = 2
    shards: int = 16
    seed: int = 11


def source_targets(sizes: Sequence[int], policy: MixPolicy) -> list[float]:
    """Words to take from each source: shares by weight, what exceeds a source's limit reshared."""
    weights = [policy.weights[i % len(policy.weights)] for i in range(len(sizes))]
    limits = [policy.most_passes * size for size in sizes]
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(policy.volume * sum(sizes), sum(limits))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= limits[i]}
        for i in full or open_:
            targets[i] = float(limits[i] if full else unit * weights[i])
        left = max(0.0, left - sum(limits[i] for i in full))
        open_ = open_ - full if full else set()
    return targets


def split_blocks(blocks: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """A row per shard with its number of blocks of each source; the columns sum to ``blocks``."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.vstack((split_blocks(drawn, left, random), split_blocks(blocks - drawn, shards - left, random)))


def _sizes(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([count_words(text) for text in utf8_texts(batch.column("text"))], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), sizes], ["doc_id", "source", "size"]
            )

    return docs.select("doc_id", "source", "text").mapInArrow(run, "doc_id long, source string, size long")


@dataclass(frozen=True)
class Mix:
    """What the mix takes: a row per source, and the documents of each source's last block."""

    policy: MixPolicy
    sized: DataFrame
    sources: DataFrame
    last: DataFrame


def _block(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """``rows`` with the columns of their source and their ``block``; blocks follow the ``draw``."""
    columns = [F.col(c) for c in sources.columns if c != "source"]
    known = sources.select(F.col("source").alias("_source"), *columns)
    joined = rows.join(F.broadcast(known), rows["source"].eqNullSafe(F.col("_source"))).drop("_source")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 33)
    return joined.withColumn("draw", draw).withColumn("block", F.shiftright(F.col("draw") * F.col("blocks"), 31))


def _passed(sums: DataFrame, order: str) -> DataFrame:
    """Of each source the row in which the running total of ``words`` reaches ``wanted``, which then
    holds what is wanted of that row."""
    ahead = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("wanted") - F.coalesce(F.sum("words").over(ahead), F.lit(0))
    return sums.withColumn("wanted", left).where("wanted > 0 and wanted <= words")


def plan_mix(docs: DataFrame, policy: MixPolicy | None = None) -> Mix:
    """Decide which blocks the mix takes and which shard gets them.

    Reads ``doc_id``, ``source`` and ``text``. The driver sees a few numbers per source,
    since each source needs a weight there.
    """
    policy = policy or MixPolicy()
    spark = docs.sparkSession
    sized = materialize(_sizes(docs))
    known = sized.groupBy("source").agg(F.sum("size").alias("words")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = [row.words for row in known]
    targets = source_targets(sizes, policy)
    per_block = max(BLOCK_WORDS, math.ceil(policy.most_passes * sum(sizes) / MOST_BLOCKS))
    # Whole passes over a source, and the words wanted beyond them.
    passes = [divmod(math.floor(target + 0.5), size or 1) for target, size in zip(targets, sizes, strict=True)]
    blocks = [max(1, math.ceil(size / per_block)) for size in sizes]
    rows = [(row.source, n, wanted) for row, n, (_, wanted) in zip(known, blocks, passes, strict=True)]
    cut = _block(sized, spark.createDataFrame(rows, "source string, blocks long, wanted long"), policy.seed)

    sums = cut.groupBy("source", "blocks", "wanted", "block").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("stretch", F.expr(f"block * {STRETCHES} div blocks"))
    stretch = _passed(sums.groupBy("source", "wanted", "stretch").agg(F.sum("words").alias("words")), "stretch")
    inside = F.broadcast(stretch.select(F.col("source").alias("_s"), F.col("stretch").alias("_t"), "wanted"))
    there = sums.drop("wanted").join(inside, F.col("source").eqNullSafe(F.col("_s")) & (F.col("stretch") == F.col("_t")))
    last = {row.source: (row.block, row.wanted) for row in _passed(there, "block").collect()}

    taken = [
        full * n + (last[row.source][0] + 1 if wanted else 0)
        for row, n, (full, wanted) in zip(known, blocks, passes, strict=True)
    ]
    dealt = split_blocks(np.array(taken, np.int64), policy.shards, np.random.default_rng(policy.seed))
    ends = np.cumsum(dealt, axis=0).T.tolist() if known else []
    plan = [
        (row.source, row.words, target, n, end, taken[i] - 1 if passes[i][1] else None, *last.get(row.source, (None, 0)))
        for i, (row, target, n, end) in enumerate(zip(known, targets, blocks, ends, strict=True))
    ]
    sources = spark.createDataFrame(
        plan,
        "source string, source_size long, target double, blocks long, ends array<long>, last_slot long, "
        "last_block long, wanted long",
    )
    return Mix(policy, sized, sources, _last_documents(_block(sized, sources, policy.seed)))


def _last_documents(placed: DataFrame) -> DataFrame:
    """(last_id, last_source, last_size, last_words): what is taken of the documents of the last blocks."""
    ahead = Window.partitionBy("source").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = placed.where("block = last_block").groupBy("source", "draw", "doc_id", "wanted")
    rows = rows.agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
    left = F.col("wanted") - F.coalesce(F.sum("words").over(ahead), F.lit(0))
    words = F.expr("greatest(0L, least(left, words)) div copies")
    return materialize(
        rows.withColumn("left", left).select(
            F.col("doc_id").alias("last_id"),
            F.col("source").alias("last_source"),
            F.expr("words div copies").alias("last_size"),
            words.alias("last_words"),
        )
    )


def _with_uses(rows: DataFrame, mix: Mix) -> DataFrame:
    """Add ``uses``: the shard, the position in it and the ``part`` taken, for each dealt block that a row is in.

    ``part`` is null if all of the document is taken.
    """
    placed = _block(rows, mix.sources, mix.policy.seed)
    last = F.col("doc_id").eqNullSafe(F.col("last_id")) & F.col("source").eqNullSafe(F.col("last_source"))
    placed = placed.join(broadcast_if_small(mix.last), last & (F.col("block") == F.col("last_block")), "left")
    uses = f"""filter(
        transform(sequence(0L, ceil({mix.policy.most_passes}) - 1L), pass -> named_struct(
          'shard', size(filter(ends, last -> last <= pass * blocks + block)),
          'position', xxhash64(doc_id, pass, {mix.policy.seed}),
          'part', if(pass * blocks + block = last_slot, last_words, null))),
        used -> used.shard < {mix.policy.shards} and coalesce(used.part, 1) > 0)"""
    return placed.withColumn("uses", F.expr(uses))


def mix_sources(docs: DataFrame, policy: MixPolicy | None = None) -> DataFrame:
    """What the mix takes of every document.

    Reads ``doc_id``, ``source`` and ``text``. Returns a row per document with ``size``
    in words, ``source``, ``source_size``, the source's ``target``, ``taken``, the words
    that the mix takes with repeats, and ``uses``: for each time that a shard takes the
    document its ``words``, the ``shard`` and the ``position`` by which the shard is
    sorted. The last document that a source gives may be taken in part, so sources meet
    their targets to the word. Null and blank texts have no words and are not taken. Rows
    that repeat a doc_id are taken alike. Equal input gives an equal mix.
    """
    mix = plan_mix(docs, policy)
    uses = F.expr(
        """filter(transform(uses, used -> named_struct(
          'words', coalesce(used.part, size), 'shard', used.shard, 'position', used.position)), used -> used.words > 0)"""
    )
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, used: total + used["words"])
    return (
        _with_uses(mix.sized, mix)
        .withColumn("uses", uses)
        .select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "uses")
    )


def repeat_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, documents being left whole.

    ``mix`` is the plan for these documents. A part of at least half of a document counts
    as all of it, a smaller one as nothing. Columns stay as they are. No text is shuffled.
    """
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("_row"))
    times = F.explode(F.expr("filter(uses, used -> used.part is null or 2 * used.part >= last_size)"))
    repeated = _with_uses(rows.where(F.col("_row.text").rlike(r"[^ \t-\r]")), mix).select("_row", times)
    return repeated.select("_row.*")
