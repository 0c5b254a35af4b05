"""From raw documents to training pieces: quality, near copies, benchmark leaks, encoding.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
and read back before the next stage. All but the last return rows of ``docs``
unchanged, in their own columns. Rows without doc_id cannot be judged by later
stages and are dropped by the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.decontamination import benchmark_leaks
from ledgerscope.llm.near_duplicates import near_duplicates
from ledgerscope.llm.pieces import encode_pieces
from ledgerscope.llm.quality import quality_rules
from ledgerscope.llm.queries import tokenizer_file
from ledgerscope.llm.texts import stored
from ledgerscope.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rejected = quality_rules(docs).where("not kept").select("doc_id").distinct()
    return docs.where(F.col("doc_id").isNotNull()).join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, once; texts that share 80 % of their shingles are near copies.

    Different texts under one doc_id all stay if one of them does, as nothing tells which of them the id means.
    """
    kept = near_duplicates(docs, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document as vocabulary pieces."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
