"""Event-study jobs over ``series_catalog``, ``series_observations`` and ``market_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import event_study as ev
from ..sources import sinks
from ..sources.tables import read_table
from ..workspace import run_folder


class EventChecksFailed(RuntimeError):
    """Raised when a completeness check on the event results does not hold."""


def _tables(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "series_catalog"),
        read_table(spark, root, "series_observations"),
        read_table(spark, root, "market_events"),
    )


def series_scan(spark: SparkSession, root: str) -> DataFrame:
    return ev.series_scan(read_table(spark, root, "series_observations"))


def event_series_pairs(spark: SparkSession, root: str) -> DataFrame:
    catalog, _, events = _tables(spark, root)
    return ev.event_series_pairs(events, catalog)


def _core(spark: SparkSession, root: str, before: int = 5, after: int = 5):
    catalog, raw, events = _tables(spark, root)
    obs = ev.series_scan(raw)
    pairs = ev.event_series_pairs(events, catalog)
    anchors = ev.event_anchor(pairs, obs, after)
    windows = ev.event_window(anchors, obs, before, after)
    return catalog, events, obs, pairs, anchors, windows


def event_anchor(spark: SparkSession, root: str) -> DataFrame:
    return _core(spark, root)[4].drop("horizon_obs", "end_value")


def event_window(spark: SparkSession, root: str, before: int = 5, after: int = 5) -> DataFrame:
    return _core(spark, root, before, after)[5]


def event_change(spark: SparkSession, root: str, before: int = 5, after: int = 5) -> DataFrame:
    _, _, _, pairs, anchors, _ = _core(spark, root, before, after)
    return ev.event_change(pairs, anchors)


def window_profile(spark: SparkSession, root: str, before: int = 5, after: int = 5) -> DataFrame:
    return ev.window_profile(_core(spark, root, before, after)[5])


def event_documents(spark: SparkSession, root: str, before: int = 5, after: int = 5) -> DataFrame:
    catalog, events, _, pairs, anchors, windows = _core(spark, root, before, after)
    return ev.event_documents(events, catalog, ev.event_change(pairs, anchors), windows)


def event_output_checks(spark: SparkSession, root: str) -> DataFrame:
    catalog, events, _, pairs, anchors, windows = _core(spark, root)
    docs = ev.event_documents(events, catalog, ev.event_change(pairs, anchors), windows)
    return ev.event_output_checks(events, catalog, docs, anchors, windows)


def event_category_impact(spark: SparkSession, root: str) -> DataFrame:
    _, events, _, pairs, anchors, _ = _core(spark, root)
    return ev.event_category_impact(ev.event_change(pairs, anchors), events)


def _moves_and_references(spark: SparkSession, root: str, out_dir: str | None, after: int):
    """Events, their moves, and the moves of ordinary days; observations are parsed once and stored."""
    catalog, raw, events = _tables(spark, root)
    path = f"{out_dir or run_folder(spark, 'event-moves')}/observations"
    sinks.write_parquet(ev.series_scan(raw), path)
    obs = spark.read.parquet(path)
    pairs = ev.event_series_pairs(events, catalog)
    anchors = ev.event_anchor(pairs, obs, after)
    return events, ev.event_change(pairs, anchors), ev.reference_moves(catalog, obs, anchors, after)


def event_window_abnormal_moves(spark: SparkSession, root: str, out_dir: str | None = None, after: int = 5) -> DataFrame:
    """Each series' move after each event, less its typical move over as many observations on ordinary days."""
    _, changes, references = _moves_and_references(spark, root, out_dir, after)
    return ev.abnormal_moves(changes, references)


def event_shock_ranking(spark: SparkSession, root: str, out_dir: str | None = None, after: int = 5) -> DataFrame:
    """Events ordered by how unusual the moves after them were, with the series that reacted most."""
    return ev.shock_ranking(*_moves_and_references(spark, root, out_dir, after))


def event_window_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write labelled window rows as CSV, one folder per event, and read them back."""
    catalog, events, _, _, _, windows = _core(spark, root)
    path = out_dir or run_folder(spark, "event-windows")
    sinks.write_csv(ev.window_export_rows(events, catalog, windows), path, partition_by="event_id")
    schema = T.StructType(
        [
            T.StructField("event_label", T.StringType()),
            T.StructField("series_id", T.StringType()),
            T.StructField("series_label", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("event_id", T.StringType()),
        ]
    )
    return sinks.read_csv(spark, path, schema).select(
        "event_id", "event_label", "series_id", "series_label", "date", "value"
    )


def read_series_text(spark: SparkSession, path: str) -> DataFrame:
    """Read two-column series text files (date, value) landed one folder per series.

    The files are read by position with a declared all-text schema; the series
    id comes from the ``series_id=<id>`` folder name.
    """
    two_columns = T.StructType(
        [
            T.StructField("obs_date", T.StringType()),
            T.StructField("value", T.StringType()),
            T.StructField("series_id", T.StringType()),
        ]
    )
    return (
        spark.read.schema(two_columns)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .csv(path)
        .select("series_id", "obs_date", "value")
    )


def event_shock_map(
    spark: SparkSession, root: str, out_dir: str | None = None, before: int = 5, after: int = 5
) -> DataFrame:
    """Whole event job: land the series as text, parse, align, check and publish documents.

    The raw observations are written as headed text files and read back with
    a declared all-text schema, as series files arrive from publishers; the
    documents are written as UTF-8 JSON. A failed completeness check stops the
    job before publishing.
    """
    base = out_dir or run_folder(spark, "event-shock-map")
    catalog, raw, events = _tables(spark, root)
    sinks.write_csv(raw.select("series_id", "obs_date", "value"), f"{base}/series_text", partition_by="series_id")
    obs = ev.series_scan(read_series_text(spark, f"{base}/series_text"))
    pairs = ev.event_series_pairs(events, catalog)
    anchors = ev.event_anchor(pairs, obs, after)
    windows = ev.event_window(anchors, obs, before, after)
    docs = ev.event_documents(events, catalog, ev.event_change(pairs, anchors), windows)
    sinks.write_parquet(docs, f"{base}/documents_table")
    published = spark.read.parquet(f"{base}/documents_table")
    checks = ev.event_output_checks(events, catalog, published, anchors, windows, before + after + 1)
    failed = checks.where(~F.col("passed")).select("check_name").collect()
    if failed:
        raise EventChecksFailed("event checks failed: " + ", ".join(r.check_name for r in failed))
    sinks.write_json(published, f"{base}/documents")
    return published
