"""The corpus operators with production settings over whole tables.

Each function takes a Spark session and the folder that holds the tables.
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.alignment import aligned_tokens
from ledgerscope.llm.decontamination import benchmark_leaks
from ledgerscope.llm.katz import katz_scores
from ledgerscope.llm.licences import licence_matches
from ledgerscope.llm.near_duplicates import near_duplicates
from ledgerscope.llm.pieces import encode_pieces
from ledgerscope.llm.quality import quality_rules
from ledgerscope.llm.shards import pack_shards
from ledgerscope.llm.token_counts import token_counts
from ledgerscope.llm.token_files import read_token_digests, write_token_files
from ledgerscope.llm.warc import read_warc, write_warc
from ledgerscope.llm.web_text import extract_text
from ledgerscope.sources.tables import read_table
from ledgerscope.workspace import run_folder


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def documents_with_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items, and where."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest document it is a near copy of."""
    return near_duplicates(read_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as vocabulary pieces, checked by decoding."""
    return encode_pieces(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind it."""
    return quality_rules(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, root, "pages"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens every document has."""
    return token_counts(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Which licences documents declare."""
    return licence_matches(read_table(spark, root, "documents"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as keyed token shards and read every document back."""
    return read_token_digests(write_token_files(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json").decode()))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal size, equal texts together."""
    return pack_shards(read_table(spark, root, "documents"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a model of the others."""
    return katz_scores(read_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages, equal ones once, and list the records read back."""
    path = f"{run_folder(spark, 'warc')}/archives"
    write_warc(read_table(spark, root, "pages"), path)

    def page(record_id: str):
        return F.regexp_extract(record_id, "page:(-?[0-9]+)", 1).cast("bigint")

    return read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
        "problem",
    )


def document_token_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies fall together in every document, and how usual these links are."""
    files = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    links = aligned_tokens(read_table(spark, root, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return links.withColumn("groups_sha256", digest).drop("groups")
