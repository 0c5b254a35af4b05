"""Writers for published results and readers that load them back.

Writers refuse an existing path unless the caller asks for another mode. The
jobs always write into folders that do not exist yet (a fresh run folder or
a new sub-folder of the caller's), so they never remove earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    quote_all: bool = False,
    mode: str = "errorifexists",
) -> str:
    """Headed UTF-8 CSV folder; quotes are escaped by doubling, as spreadsheets expect."""
    writer = df.write.mode(mode).option("header", True).option("escape", '"').option("encoding", "UTF-8")
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if quote_all:
        writer = writer.option("quoteAll", True)
    # Keep empty strings distinguishable from NULL on the way back.
    writer = writer.option("emptyValue", '""')
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; a missing folder is an error.

    Partition columns named in ``schema`` are restored from ``name=value``
    folder names with the declared type.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """UTF-8 JSON lines; non-ASCII text is written as is, not escaped."""
    df.write.mode(mode).option("encoding", "UTF-8").option("ignoreNullFields", False).json(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)
    return path


def replace_table(df: DataFrame, name: str, location: str) -> str:
    """Point the named table at a new copy of ``df``'s rows written to ``location``.

    The table is replaced whole in the catalog; its data goes to a new folder
    each time, so no earlier files are removed and a new session never trips
    over files a previous session left under the warehouse.
    """
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return name
