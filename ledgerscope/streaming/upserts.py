"""Keep the current-documents and panel tables up to date as re-fetched documents arrive.

Both merges run as Structured Streaming ``foreachBatch`` steps over the
arriving documents. A micro-batch merges with the newest version written
before it and publishes a new version under its own batch id, so a replay
after a restart reproduces the same version and a second run over the same
input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import filings as fl
from ..sources.tables import PANEL_COLUMNS, PANEL_SCHEMA
from . import snapshots
from .invoice_stream import _run

CURRENT_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("cik", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("fact_entries", T.IntegerType()),
        T.StructField("observations", T.LongType()),
    ]
)


def merge_current_documents(current: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per cik keep the later fetch; an equal or earlier fetch leaves the stored row."""
    incoming = fl.document_upsert_state(arrivals).withColumn("_incoming", F.lit(1))
    stored = current.withColumn("_incoming", F.lit(0))
    both = stored.unionByName(incoming)
    pick = F.row_number().over(Window.partitionBy("cik").orderBy(F.col("fetched_at").desc(), F.col("_incoming").asc()))
    return both.withColumn("_rn", pick).where(F.col("_rn") == 1).drop("_rn", "_incoming")


def documents_upsert_stream(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = snapshots.latest(spark, table, CURRENT_DOCS_SCHEMA, before=batch_id)
        merged = merge_current_documents(current, batch)
        snapshots.write_version(merged, table, batch_id)

    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(q)


def current_documents(spark: SparkSession, table: str) -> DataFrame:
    return snapshots.latest(spark, table, CURRENT_DOCS_SCHEMA)


def panel_upsert_stream(
    stream: DataFrame,
    filers: DataFrame,
    docs_store: str,
    table: str,
    checkpoint: str,
    years=fl.DEFAULT_YEARS,
    url_template: str = fl.DEFAULT_URL_TEMPLATE,
    run_ts: str = "",
) -> StreamingQuery:
    """Replace each arriving company's panel rows with those its newest document yields.

    Arriving documents are kept in a store (one folder per batch). For the
    companies of a batch, the panel is rebuilt from all their stored documents
    under the usual rules, and their old rows, including years the newer
    document no longer completes, are replaced.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{docs_store}/batch_id={batch_id}")
        stored = spark.read.parquet(docs_store).where(F.col("batch_id") <= batch_id).drop("batch_id")
        touched = batch.select("cik").distinct()
        docs = stored.join(touched, "cik", "left_semi")
        fresh = fl.facts_to_panel(filers, docs, years, url_template, run_ts)
        previous = snapshots.latest(spark, table, PANEL_SCHEMA, before=batch_id)
        kept = previous.join(touched, "cik", "left_anti")
        snapshots.write_version(kept.unionByName(fresh.select(*PANEL_COLUMNS)), table, batch_id)

    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(q)


def current_panel(spark: SparkSession, table: str) -> DataFrame:
    return snapshots.latest(spark, table, PANEL_SCHEMA)
