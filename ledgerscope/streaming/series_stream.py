"""Event movements kept current as series observations arrive.

Arriving raw rows are stored per micro-batch. For the series a batch
touches, observations are renumbered by date (late or out-of-order rows are
placed where they belong) and every event's anchor, window and change for
those series are recomputed; the other series' rows carry over. A pair is
final once its window reaches the full horizon after the anchor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import event_study as ev
from . import snapshots
from .invoice_stream import _run

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("start_value", T.DoubleType()),
        T.StructField("end_value", T.DoubleType()),
        T.StructField("horizon_obs", T.IntegerType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("direction", T.StringType()),
        T.StructField("final", T.BooleanType()),
    ]
)

CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields if f.name != "final"]


def changes_for(events: DataFrame, catalog: DataFrame, raw_obs: DataFrame, after: int) -> DataFrame:
    obs = ev.series_scan(raw_obs)
    pairs = ev.event_series_pairs(events, catalog)
    changes = ev.event_change(pairs, ev.event_anchor(pairs, obs, after))
    return changes.withColumn("final", F.coalesce(F.col("horizon_obs") == after, F.lit(False)))


def event_changes_stream(
    stream: DataFrame,
    events: DataFrame,
    catalog: DataFrame,
    obs_store: str,
    table: str,
    checkpoint: str,
    after: int = 5,
) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{obs_store}/batch_id={batch_id}")
        stored = spark.read.parquet(obs_store).where(F.col("batch_id") <= batch_id).drop("batch_id")
        touched = batch.select("series_id").distinct()
        previous = snapshots.latest(spark, table, CHANGE_SCHEMA, before=batch_id)
        if batch_id == 0 or previous.isEmpty():
            # First version: every pair, those of unseen series without an anchor yet.
            scope = catalog
            kept = previous.limit(0)
        else:
            scope = catalog.join(touched, "series_id", "left_semi")
            kept = previous.join(touched, "series_id", "left_anti")
        fresh = changes_for(events, scope, stored.join(scope.select("series_id"), "series_id", "left_semi"), after)
        snapshots.write_version(kept.unionByName(fresh.select(*[f.name for f in CHANGE_SCHEMA.fields])), table, batch_id)

    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(q)


def current_changes(spark: SparkSession, table: str) -> DataFrame:
    return snapshots.latest(spark, table, CHANGE_SCHEMA).select(*CHANGE_COLUMNS)
