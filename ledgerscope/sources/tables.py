"""Readers for the landed tables and declared schemas for the files we write.

Every reader takes the folder that holds the tables; nothing here knows where
that folder lives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread_thin_scan(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that arrives in fewer splits than the cluster has cores.

    A large table in many files is already read in parallel and is returned
    untouched; a table landed as one unsplittable file would otherwise be
    parsed by a single task. Only the planned split count is inspected, so no
    job runs here.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


class MissingColumnsError(ValueError):
    """Raised before any job runs when a required input column is absent."""

    def __init__(self, table: str, missing: list[str]):
        self.missing = missing
        super().__init__(f"{table} is missing required columns: {', '.join(missing)}")


def require_columns(df: DataFrame, required: Iterable[str], table: str = "input") -> DataFrame:
    """Fail, naming the missing columns in sorted order, if any is absent.

    The check reads only the analysed schema, so it starts no Spark job.
    """
    present = set(df.columns)
    missing = sorted(c for c in set(required) if c not in present)
    if missing:
        raise MissingColumnsError(table, missing)
    return df


# Company-year panel as written to and read back from CSV.
PANEL_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("cik", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("downloaded_at_utc", T.StringType()),
        T.StructField("assets_usd", T.DoubleType()),
        T.StructField("liabilities_usd", T.DoubleType()),
        T.StructField("current_assets_usd", T.DoubleType()),
        T.StructField("current_liabilities_usd", T.DoubleType()),
        T.StructField("operating_cashflow_usd", T.DoubleType()),
        T.StructField("revenue_usd", T.DoubleType()),
        T.StructField("net_income_usd", T.DoubleType()),
        T.StructField("equity_usd", T.DoubleType()),
    ]
)

PANEL_COLUMNS = [f.name for f in PANEL_SCHEMA.fields]
