"""What-if margin jobs over ``market_profiles`` and ``shock_scenarios``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import scenarios as sx
from ..sources import sinks
from ..sources.tables import read_table
from ..workspace import run_folder


def _grid(spark: SparkSession, root: str) -> DataFrame:
    return sx.scenario_grid(read_table(spark, root, "market_profiles"), read_table(spark, root, "shock_scenarios"))


def scenario_grid(spark: SparkSession, root: str) -> DataFrame:
    return _grid(spark, root).select("profile_id", "scenario_id", *sx.SHOCKS)


def scenario_results(spark: SparkSession, root: str) -> DataFrame:
    return sx.scenario_results(_grid(spark, root))


def scenario_deltas(spark: SparkSession, root: str) -> DataFrame:
    return sx.scenario_deltas(_grid(spark, root))


def scenario_pressure(spark: SparkSession, root: str) -> DataFrame:
    return sx.scenario_pressure(_grid(spark, root))


def factor_impacts(spark: SparkSession, root: str) -> DataFrame:
    return sx.factor_impacts(_grid(spark, root))


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("scenario_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("fx_change", T.DoubleType()),
        T.StructField("logistics_change", T.DoubleType()),
        T.StructField("price_change", T.DoubleType()),
        T.StructField("cogs_change", T.DoubleType()),
        T.StructField("orders", T.DoubleType()),
        T.StructField("revenue_cny", T.DoubleType()),
        T.StructField("contribution_profit", T.DoubleType()),
        T.StructField("contribution_margin", T.DoubleType()),
        T.StructField("pressure_level", T.StringType()),
    ]
)


def scenario_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the fully quoted export and read it back with its declared schema."""
    path = out_dir or run_folder(spark, "scenario-export")
    sinks.write_csv(sx.export_rows(sx.margin_what_if(_grid(spark, root), sx.EXPORT_CARRIED)), path, quote_all=True)
    return sinks.read_csv(spark, path, EXPORT_SCHEMA)


def margin_what_if(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole what-if job: results with pressure, the quoted export and the factor-impact side table."""
    base = out_dir or run_folder(spark, "margin-what-if")
    grid = _grid(spark, root)
    sinks.write_parquet(sx.margin_what_if(grid, sx.EXPORT_CARRIED), f"{base}/results")
    results = spark.read.parquet(f"{base}/results")
    sinks.write_csv(sx.export_rows(results), f"{base}/export", quote_all=True)
    sinks.write_parquet(sx.factor_impacts(grid), f"{base}/factor_impacts")
    return results.drop(*sx.EXPORT_CARRIED)


def market_stress_report(spark: SparkSession, root: str) -> DataFrame:
    return sx.market_stress(_grid(spark, root))


def scenario_breakeven_shocks(spark: SparkSession, root: str) -> DataFrame:
    return sx.breakeven_shocks(read_table(spark, root, "market_profiles"))


def scenario_range_sweep(spark: SparkSession, root: str) -> DataFrame:
    return sx.scenario_range_sweep(read_table(spark, root, "market_profiles"))


def profile_profit_range(spark: SparkSession, root: str) -> DataFrame:
    return sx.profile_profit_range(read_table(spark, root, "market_profiles"))


def best_price_change(spark: SparkSession, root: str) -> DataFrame:
    return sx.best_price_change(read_table(spark, root, "market_profiles"))
