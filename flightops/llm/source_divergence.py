"""How far the vocabulary of each source departs from that of the others.

Every source of a language is a column of term counts over the language's vocabulary. The
vocabulary is reordered so that terms with equal counts lie next to each other, and each
column is stored as runs of equal values. Two columns are compared run by run: where the
runs of both overlap, the difference of one term is multiplied by the number of terms. A
vocabulary has many rare terms with few different counts, so there are far fewer runs than
terms. It is compared in stretches, so no task holds a whole vocabulary.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.llm.groups import group_starts
from flightops.operators.materialize import Scratch, materialize

#: Documents of a language that a term must occur in to count.
LEAST_DOCUMENTS = 10
#: Most characteristic terms reported per source.
TOP_TERMS = 10
#: Shares are counted in parts of this many, plus one.
PARTS = 1_000_000_000
#: A task passes its counts on after this many terms, or bytes of text.
HELD_TERMS, HELD_BYTES = 500_000, 1 << 27

#: A-Z become a-z; all other ASCII characters but letters separate terms.
_FOLDED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    """The terms of a text: stretches of ASCII letters and of characters beyond ASCII, A-Z as a-z."""
    return text.encode().translate(_FOLDED).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents), summed within each task only.

    Each source also has rows with an empty term and zeros, so that sources without terms
    are known too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        spread: dict[tuple[str, str], Counter] = defaultdict(Counter)
        terms, size = 0, 0
        for batch in batches:
            columns = [batch.column(c) for c in ("lang", "source", "text")]
            for lang, source, text in zip(*columns, strict=True):
                group, words = (lang.as_py(), source.as_py()), terms_of(text.as_py())
                seen = spread[group]
                terms, size = terms - len(seen), size + len(words) + sum(map(len, words))
                counts[group].update(words)
                seen.update(set(words))
                terms += len(seen)
                if terms > HELD_TERMS or size > HELD_BYTES:
                    yield from _counted(counts, spread)
                    terms, size = 0, 0
        yield from _counted(counts, spread)

    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return docs.select(*filled).mapInArrow(run, "lang string, source string, term string, count long, documents long")


def _counted(counts: dict, spread: dict) -> Iterator[pa.RecordBatch]:
    """Return and forget what was counted."""
    while counts:
        (lang, source), found = counts.popitem()
        documents = spread.pop((lang, source))
        names = pa.array([b"", *found], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(names), pa.string()),
                pa.array([source] * len(names), pa.string()),
                names,
                pa.array([0, *found.values()], pa.int64()),
                pa.array([0, *(documents[term] for term in found)], pa.int64()),
            ],
            ["lang", "source", "term", "count", "documents"],
        )


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of terms with these counts, in parts; exact for counts of any size."""
    exact = (counts.astype(object) + 2) * PARTS // (total + 2 * terms) + 1
    return exact.astype(np.int64)


def difference(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """What a term with these shares adds to the distance of two sources."""
    return (one - two) ** 2 // (one + two)


def encode_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, values) of the runs of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return starts, values[starts]


def run_distance(one: tuple, two: tuple, before: np.ndarray) -> int:
    """Sum of ``difference`` over two columns given as runs; ``before[i]`` terms lie ahead of place i."""
    starts = np.union1d(one[0], two[0])
    there = [values[np.searchsorted(begins, starts, "right") - 1] for begins, values in (one, two)]
    lengths = np.diff(np.append(before[starts], before[-1]))
    return int((difference(*there) * lengths).sum())


def _pair_distances(vocabulary: DataFrame, totals: dict[str, dict[str, int]], terms: dict[str, int]) -> DataFrame:
    """(lang, source, item, value) of every two sources, with source < item."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = group_starts(batch, ["lang"])
            for start, end in zip(starts, np.append(starts[1:], batch.num_rows), strict=True):
                lang, lists = batch.column("lang")[start].as_py(), batch.column("counts").slice(start, end - start)
                entries = lists.flatten()
                place = np.repeat(np.arange(end - start), np.asarray(lists.value_lengths()))
                sources, counts = entries.field("source").dictionary_encode(), np.asarray(entries.field("count"))
                number, names = np.asarray(sources.indices), sources.dictionary.to_pylist()
                before = np.append(0, np.cumsum(np.asarray(batch.column("terms"))[start:end]))
                runs = {}
                for source, total in totals[lang].items():
                    column = np.zeros(end - start, np.int64)
                    if source in names:
                        own = number == names.index(source)
                        column[place[own]] = counts[own]
                    begins, values = encode_runs(column)
                    runs[source] = begins, shares(values, total, terms[lang])
                pairs = list(combinations(sorted(runs), 2))
                values = [run_distance(runs[a], runs[b], before) for a, b in pairs]
                columns = [[lang] * len(pairs), [a for a, _ in pairs], [b for _, b in pairs]]
                arrays = [*(pa.array(c, pa.string()) for c in columns), pa.array(values, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "source", "item", "value"])

    alike = vocabulary.groupBy("lang", "counts").agg(F.count("*").alias("terms"))
    parts = alike.sortWithinPartitions("lang", "counts").mapInArrow(
        compare, "lang string, source string, item string, value long"
    )
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language, and name the terms that each source prefers.

    Reads ``text``, ``lang`` and ``source``; nulls count as empty. A language's vocabulary
    has the terms of at least ``least_documents`` of its rows. Returns (lang, source, part,
    item, value, rank). In part ``pair``, ``item`` is each other source of the language
    and ``value`` their distance, 0 for an empty vocabulary. In part ``term`` it is a term
    whose share in the source exceeds that in the language, with what it adds to their
    distance, down to rank ``top_terms``. Larger values come first, then smaller items. A
    repeated row counts as another document; an empty table gives no rows.

    The driver sees one number per source and language, of which the result has a row per
    pair.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        counted = scratch.keep(count_terms(docs))
        per_source = counted.repartition("lang", "term").groupBy("lang", "term", "source")
        vocabulary = scratch.keep(
            per_source.agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .where("term != ''")
            .groupBy("lang", "term")
            .agg(
                F.array_sort(F.collect_list(F.struct("source", "count"))).alias("counts"),
                F.sum("documents").alias("documents"),
            )
            .where(F.col("documents") >= least_documents)
            .select("lang", "term", "counts")
        )
        each = vocabulary.select("lang", "term", F.explode("counts").alias("own"), "counts")
        sums = each.groupBy("lang", "own.source").agg(F.sum("own.count").alias("total"))
        sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
        known = counted.where("term = ''").select("lang", "source").distinct()
        rows = known.join(sums, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0).collect()
        totals: dict[str, dict[str, int]] = defaultdict(dict)
        for row in rows:
            totals[row.lang][row.source] = row.total
        groups = spark.createDataFrame(
            [(r.lang, r.source, r.total, sum(totals[r.lang].values()), r.terms) for r in rows],
            "lang string, source string, total long, lang_total long, terms long",
        )

        distances = scratch.keep(_pair_distances(vocabulary, totals, {r.lang: r.terms for r in rows}))
        both = distances.unionByName(
            distances.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
        )
        others = groups.select("lang", F.col("source").alias("item"))
        pairs = groups.select("lang", "source").join(others, "lang").where("source != item")
        pairs = pairs.join(both, ["lang", "source", "item"], "left").na.fill(0, ["value"])

        def share(count: str, total: str) -> str:
            return f"1 + ({PARTS}BD * ({count} + 2)) div ({total} + 2 * terms)"

        terms = (
            each.select("lang", "term", "own.*", F.expr("aggregate(counts, 0L, (n, c) -> n + c.count)").alias("in_lang"))
            .join(F.broadcast(groups), ["lang", "source"])
            .selectExpr("*", f"{share('count', 'total')} as p", f"{share('in_lang', 'lang_total')} as q")
            .where("p > q")
            .selectExpr("lang", "source", "term as item", "((p - q) * (p - q)) div (p + q) as value")
        )
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        rank = F.row_number().over(order).alias("rank")
        columns = ["lang", "source", "part", "item", "value", "rank"]
        ranked = pairs.select("*", F.lit("pair").alias("part"), rank).select(columns)
        best = terms.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= top_terms).select(columns)
        return materialize(ranked.unionByName(best))
