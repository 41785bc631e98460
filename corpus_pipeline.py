"""Prepare a corpus of documents for training, stage by stage.

Each stage takes what the one before it kept. ``run`` writes the result of every stage as
Parquet and reads it again, so a stage is computed once and survives lost executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm import tables
from flightops.llm.byte_bpe import encode_checked, parse_ranks
from flightops.llm.jobs import BYTE_RANKS, held_out, tokenizer_file
from flightops.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from flightops.llm.minhash_dedup import near_duplicates
from flightops.llm.mixing import plan_mix, repeat_documents
from flightops.operators.materialize import materialize
from flightops.operators.ranking import best_per_group
from flightops.workspace import new_folder


#: Shards that the encoded corpus is dealt to, and the seed of that.
SHARDS, SEED = 16, 17


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of undetermined language, which have no text or no letter in it.

    An uncertain answer is no reason to drop a document: short clean texts get those too.
    Every row is judged by its own text, so repeated rows and those without a doc_id are
    safe. An empty table stays empty.
    """
    model = learn_languages(docs.where(~held_out()))
    # Names of their own keep the table's columns apart from those that are added.
    names = [name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)]
    found = identify_languages(docs.toDF(*names), model, keep=names)
    return found.where(F.col("lang_pred") != UNDETERMINED).select(names).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows that share a doc_id count as one document, of which one row stays. Rows without a
    doc_id cannot be told apart, so all of them stay, as do texts without words.
    """
    found = near_duplicates(docs).where("doc_id is not null")
    gone = materialize(found.where("not kept").select(F.col("doc_id").alias("_id")).distinct())
    kept = docs.join(gone, docs["doc_id"] == gone["_id"], "left_anti")
    again = materialize(found.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id"))
    if again.isEmpty():
        return kept
    same = kept["doc_id"] == again["_id"]
    repeated = best_per_group(kept.join(again, same, "left_semi"), ["doc_id"], [F.desc("text")])
    return kept.join(again, same, "left_anti").unionByName(repeated)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for: not at all, once or twice.

    Rows that share a doc_id or have none are taken alike; texts without words are not taken.
    """
    return repeat_documents(docs, plan_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts to byte-level token ids, packed in 32 bits each, ready for training.

    Fails if the ids of a text do not decode to it. Each row gets a ``shard`` and a random
    ``position`` there, so that repeats of a document end up far apart. A null text has no
    ids; rows without a doc_id are encoded like others.
    """
    encoded = encode_checked(docs, parse_ranks(tokenizer_file(BYTE_RANKS)))
    shard = F.floor(F.rand(SEED) * SHARDS).cast("int")
    return encoded.select("doc_id", "n_tokens", "ids", shard.alias("shard"), F.rand(SEED + 1).alias("position"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("byte-level encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs = tables.documents(spark, sf_dir)
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
