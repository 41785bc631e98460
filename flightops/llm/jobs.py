"""One job per operator: apply it to a whole table of a folder and return its full result.

Jobs that need a tokenizer take its file from the folder that the environment variable
TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm import fill_in_middle, tables
from flightops.llm.byte_bpe import parse_ranks, round_trip
from flightops.llm.deobfuscation import count_letters
from flightops.llm.language_id import identify_languages, learn_languages
from flightops.llm.minhash_dedup import near_duplicates
from flightops.llm.mixing import mix_sources
from flightops.llm.sharding import shard_documents
from flightops.llm.source_divergence import source_divergence
from flightops.llm.token_counts import count_tokens
from flightops.llm.toxicity import learn_toxicity, score_toxicity
from flightops.llm.url_filter import judge_urls
from flightops.llm.vector_dedup import near_duplicate_vectors
from flightops.llm.vector_topk import top_matches
from flightops.llm.warc import read_records, write_archives
from flightops.workspace import new_folder

PIECE_MODEL, BYTE_RANKS = "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, path: str | None = None) -> bytes:
    """Content of ``path``, or of ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out() -> Column:
    """Documents that no language model learns from: a fifth, by the checksum of the doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read every record back by the index."""
    archives = new_folder(spark, "warc")
    index = write_archives(tables.pages(spark, folder), archives)
    records = read_records(index, archives)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents with a network trained on part of them."""
    docs = tables.documents(spark, folder)
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings with a cosine of at least 0.9."""
    return near_duplicate_vectors(tables.embeddings(spark, folder))


def document_token_counts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Count the sentencepiece tokens of all documents."""
    return count_tokens(tables.documents(spark, folder), tokenizer_file(PIECE_MODEL, model_path))


def encoded_digests(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Encode and decode all texts; return the number of ids and digests of ids and bytes."""
    return round_trip(docs, pieces).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode all documents to byte-level ids and decode these again."""
    return encoded_digests(tables.documents(spark, folder), parse_ranks(tokenizer_file(BYTE_RANKS, ranks_path)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of all documents to their target weights."""
    mix = mix_sources(tables.documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all near-duplicate documents."""
    return near_duplicates(tables.documents(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block all pages by their URL."""
    return judge_urls(tables.pages(spark, folder))


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_matches(tables.embeddings(spark, folder), F.col("vec_id") % 100 == 0, k=10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 16 shards."""
    return shard_documents(tables.documents(spark, folder), shards=16)


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all documents for filling in their middle, and restore them from that."""
    examples = fill_in_middle.round_trip(tables.documents(spark, folder))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.encode("output", "utf-8"), 256).alias("output_sha256"),
        F.sha2(F.encode("restored", "utf-8"), 256).alias("restored_sha256"),
    )


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the vocabularies of all sources of each language."""
    return source_divergence(tables.documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a model trained on three quarters of the labels."""
    docs = tables.documents(spark, folder)
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    letters = count_letters(docs)
    model = learn_toxicity(docs, tables.labels(spark, folder).where(~unseen), letters)
    return score_toxicity(docs, letters, model).select("doc_id", unseen.alias("held_out"), "score", "predicted")
