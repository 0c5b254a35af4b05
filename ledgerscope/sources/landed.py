"""Readers for files as publishers deliver them, turned into the tables the jobs use.

* company-facts JSON documents (nested maps: taxonomy -> tag -> units ->
  unit -> observations), one file per company, into ``filing_documents`` rows;
* invoice lines as headed CSV or Parquet, all fields kept as text;
* two-column series files (date, value) named after their series.

Every reader declares its schema, so nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import require_columns

# One observation of a company-facts document as published (the year is a number there).
_OBSERVATION = T.StructType(
    [
        T.StructField("form", T.StringType()),
        T.StructField("fp", T.StringType()),
        T.StructField("fy", T.StringType()),
        T.StructField("val", T.DoubleType()),
        T.StructField("filed", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("accn", T.StringType()),
    ]
)
_CONCEPT = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("units", T.MapType(T.StringType(), T.ArrayType(_OBSERVATION))),
    ]
)
COMPANY_FACTS_JSON_SCHEMA = T.StructType(
    [
        T.StructField("cik", T.StringType()),
        T.StructField("entityName", T.StringType()),
        T.StructField("facts", T.MapType(T.StringType(), T.MapType(T.StringType(), _CONCEPT))),
    ]
)


def _flatten_facts(facts: Column) -> Column:
    """Nested taxonomy/tag/unit maps as a list of (taxonomy, tag, unit, observations) entries."""
    return F.flatten(
        F.transform(
            F.map_entries(facts),
            lambda tx: F.flatten(
                F.transform(
                    F.map_entries(tx["value"]),
                    lambda tg: F.transform(
                        F.map_entries(tg["value"]["units"]),
                        lambda u: F.struct(
                            tx["key"].alias("taxonomy"),
                            tg["key"].alias("tag"),
                            u["key"].alias("unit"),
                            u["value"].alias("observations"),
                        ),
                    ),
                )
            ),
        )
    )


def read_company_facts_json(spark: SparkSession, path: str, fetched_at: str | None = None) -> DataFrame:
    """``filing_documents`` rows from a folder of company-facts JSON files.

    The cik is the document's own, zero-padded to 10 digits, or else taken from
    a file name like ``CIK0000320193.json``. A missing level of the nested
    maps yields no entries, as an absent key does. ``fetched_at`` defaults to
    each file's modification time.
    """
    raw = (
        spark.read.schema(COMPANY_FACTS_JSON_SCHEMA)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .json(path)
        .select("*", "_metadata.file_name", "_metadata.file_modification_time")
    )
    from_name = F.regexp_extract("file_name", r"([0-9]{1,10})\.json$", 1)
    cik = F.lpad(F.coalesce(F.col("cik"), F.when(from_name != "", from_name)), 10, "0")
    when = F.lit(fetched_at).cast("timestamp") if fetched_at else F.col("file_modification_time")
    return raw.select(
        cik.alias("cik"),
        F.col("entityName").alias("entity_name"),
        when.alias("fetched_at"),
        F.when(F.col("facts").isNotNull(), _flatten_facts(F.col("facts"))).alias("facts"),
    )


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Invoice lines from CSV (headed, every field as text) or Parquet; required columns checked first."""
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        df = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    from ..operators.retail import REQUIRED_COLUMNS

    return require_columns(df, REQUIRED_COLUMNS, "invoice lines")


SERIES_FILE_SCHEMA = T.StructType(
    [T.StructField("obs_date", T.StringType()), T.StructField("value", T.StringType())]
)


def read_series_files(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Stacked ``series_observations`` rows from two-column files, series id from each file name.

    Columns are taken by position, whatever the header says, and kept as text
    for the strict parsers downstream.
    """
    df = spark.read.schema(SERIES_FILE_SCHEMA).option("header", header).csv(path)
    series = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    return df.select(series.alias("series_id"), "obs_date", "value")
