"""Near-duplicate documents by HyperMinHash.

The shingles of a document are dealt to a fixed number of registers by their hash. A
register keeps of the smallest hash that it got only the number of leading zeros and
ten mantissa bits, so 72 registers take 144 bytes however long the document is. Three
registers form a band; documents that agree in a band meet in a bucket. There an
estimate of their similarity, corrected for registers that agree by chance, sorts out
pairs that merely share a passage. The rest is confirmed on the full shingle sets.

Two documents at the threshold of 0.75 agree in none of the 24 bands with a
probability of 2 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.batches import in_parts
from flightops.llm.groups import map_groups, pair_blocks, spanning_links
from flightops.llm.shingles import mix, shingle_set, utf8_texts
from flightops.llm.similar import candidate_components, candidates_only, links_batch
from flightops.operators.graph import connected_components
from flightops.operators.materialize import Scratch, materialize

BANDS, BAND_REGISTERS = 24, 3
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
EMPTY = 0xFFFF
#: Documents are linked if 100 x intersection >= this x union of their shingle sets.
THRESHOLD_PERCENT = 75
#: Shingles of the documents that are confirmed at once.
CONFIRM_SHINGLES = 2_000_000

#: The sketch for estimates has the low byte of each register, and this one for an empty one.
NO_BYTE = 255
#: How often two unrelated registers agree in that byte.
CHANCE = 1 / 255
#: Estimates may err by this many standard deviations before a true link is lost.
DEVIATIONS = 4.5


def registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of a shingle set as 16-bit values: leading zeros, then mantissa."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    place = ((shingles >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    values = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(1)
    np.minimum.at(least, place.astype(np.int64), values)
    # A float64 holds exponent and mantissa of an integer side by side.
    bits = least.astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 63) - (bits >> np.uint64(52))
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    packed = np.where(bits == 0, np.uint64(EMPTY - 1), (zeros << np.uint64(MANTISSA_BITS)) | mantissa)
    packed[least == np.iinfo(np.uint64).max] = EMPTY
    return packed.astype(np.uint16)


def band_keys(packed: np.ndarray) -> list[int]:
    """A key for each band with a filled register: its number and its three registers."""
    bands = packed.reshape(BANDS, BAND_REGISTERS).astype(np.int64)
    keys = (np.arange(BANDS) << 48) | (bands[:, 0] << 32) | (bands[:, 1] << 16) | bands[:, 2]
    return keys[(bands != EMPTY).any(axis=1)].tolist()


def estimate_sketch(packed: np.ndarray, size: int) -> bytes:
    """The size of a shingle set in four bytes, then the low byte of each register."""
    low = np.minimum(packed & 255, NO_BYTE - 1)
    return np.array(size, "<u4").tobytes() + np.where(packed == EMPTY, NO_BYTE, low).astype(np.uint8).tobytes()


def looks_similar(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the similarity may reach the threshold, by what two sketches show.

    Registers that agree beyond chance estimate the similarity. Each one that differs
    also proves a shingle which only one side has. Short documents leave too few
    registers for an estimate, but there these proofs count nearly all differences, so
    short texts that share a phrase are not taken for possible copies.
    """
    sizes, size = others[:, :4].copy().view("<u4")[:, 0].astype(np.int64), int(one[:4].copy().view("<u4")[0])
    one, others = one[4:], others[:, 4:]
    used = ((others != NO_BYTE) | (one != NO_BYTE)).sum(axis=1)
    differ = (others != one).sum(axis=1)
    similarity = (1 - differ / np.maximum(used, 1) - CHANCE) / (1 - CHANCE)
    least = THRESHOLD_PERCENT / 100
    likely = similarity >= least - DEVIATIONS * np.sqrt(least * (1 - least) / np.maximum(used, 1))
    apart = np.maximum(differ, np.abs(sizes - size))
    return likely & (100 * (sizes + size - apart) >= THRESHOLD_PERCENT * (sizes + size + apart))


def sketch_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, sketch) of every document's whole text.

    Equal shingle sets have equal ``set_key``; it is null for texts without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sizes, keys, bands, sketches = [], [], [], []
            for text in utf8_texts(batch.column("text")):
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), bands.append(None), sketches.append(None)
                    continue
                packed = registers(shingles)
                key = (shingles.sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64))
                keys.append(np.array(key).tobytes()), bands.append(band_keys(packed))
                sketches.append(estimate_sketch(packed, len(shingles)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch"],
            )

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def confirmed_links(candidates: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Compare the documents of each candidate component on their full shingle sets.

    ``candidates`` has (id, component, n_shingles). Returns links (src, dst) that
    connect all documents which true links connect, and no others.
    """

    def compare(table: pa.Table, starts: np.ndarray):
        found, ids = [], table["id"].to_numpy()
        texts = list(utf8_texts(table["text"].combine_chunks()))
        for start, end in zip(starts, np.append(starts[1:], table.num_rows), strict=True):
            if end - start < 2:
                continue
            sets = [shingle_set(text) for text in texts[start:end]]
            sizes = np.array([len(s) for s in sets])
            known, flat = np.unique(np.concatenate(sets), return_inverse=True)
            begins = np.cumsum(sizes) - sizes

            def linked(i: int, others: np.ndarray) -> np.ndarray:
                marks = np.zeros(len(known), np.int64)
                marks[flat[begins[i] : begins[i] + sizes[i]]] = 1
                if len(others) < 8:
                    shared = np.array([marks[flat[begins[j] : begins[j] + sizes[j]]].sum() for j in others])
                else:
                    shared = np.add.reduceat(marks[flat], begins)[others]
                return 100 * shared >= THRESHOLD_PERCENT * (sizes[i] + sizes[others] - shared)

            found += [(ids[start + i], ids[start + j]) for i, j in spanning_links(end - start, linked)]
        if found:
            yield links_batch(found)

    blocks = pair_blocks(candidates, "component", "id", CONFIRM_SHINGLES, scratch, weight="n_shingles")
    texts = candidates_only(docs.select(F.col("doc_id").alias("id"), "text"), candidates)
    whole = blocks.select("component", "_low", "_high", "id").join(texts, "id")
    return map_groups(whole, ["component", "_low", "_high"], compare, "src long, dst long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets are alike for at least 75 percent.

    Reads ``doc_id`` and ``text``. Returns a row per document with ``n_shingles``,
    ``component_id``, the smallest doc_id that links reach from it, and ``kept``, true
    for the one document that stands for its group. Texts without words (null, empty or
    blank) and rows without a doc_id link with nothing and are kept; copies of a row
    get the same values. Other columns are ignored.

    Documents with equal sets are treated as one until the end, so a group of exact
    copies of any size costs what one document costs.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        sketches = scratch.keep(sketch_documents(docs))
        classes = scratch.keep(
            sketches.where("set_key is not null and doc_id is not null")
            .groupBy("set_key")
            .agg(
                F.min("doc_id").alias("id"),
                F.count("*").alias("copies"),
                F.first("n_shingles").alias("n_shingles"),
                F.first("bands").alias("bands"),
                F.first("sketch").alias("sketch"),
            )
        )
        buckets = classes.select(F.explode("bands").alias("bucket"), "id", "sketch")
        candidates = candidate_components(buckets, looks_similar, scratch)
        candidates = scratch.keep(candidates.join(classes.select("id", "n_shingles"), "id"))
        components = connected_components(confirmed_links(candidates, docs, scratch))
        grouped = scratch.keep(
            classes.join(components.withColumnRenamed("vertex", "id"), "id", "left")
            .where("copies > 1 or component is not null")
            .select("set_key", F.coalesce("component", "id").alias("component"))
        )
        component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        return materialize(
            sketches.select("doc_id", "n_shingles", "set_key")
            .join(grouped, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )
