"""Sinks and readers give back exactly what was written, in a fresh folder per run."""

import tempfile

from pyspark.sql import functions as F

from ledgerscope.plans import filing_screen as fs
from ledgerscope.sources import sinks
from ledgerscope.sources.tables import PANEL_SCHEMA


def test_panel_csv_round_trip_keeps_zeros_quotes_and_doubles(spark):
    rows = [
        ("AAAAA", 'Acme, "Quoted" Ltd.', "Tech", 2022, "0000000042", "u", "t", 0.1, 1e300, -0.0, 3.3333333333333335, 5e-324, 1.0, 2.0, 3.0),
        ("BBBBB", "Zürich Água", None, 2023, "0000000007", "u", "t", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0),
    ]
    df = spark.createDataFrame(rows, PANEL_SCHEMA)
    path = tempfile.mkdtemp(prefix="panel-") + "/panel"
    fs.write_panel_csv(df, path)
    back = fs.read_panel_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_reading_a_missing_panel_folder_fails(spark):
    import pytest

    with pytest.raises(Exception):
        fs.read_panel_csv(spark, tempfile.mkdtemp(prefix="none-") + "/absent").collect()


def test_json_keeps_non_ascii(spark):
    df = spark.createDataFrame([("地缘政治风险", 1.5)], "label string, v double")
    path = tempfile.mkdtemp(prefix="json-") + "/doc"
    sinks.write_json(df, path)
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert "地缘政治风险" in text


def test_fully_quoted_csv_round_trip(spark, root_tiny):
    from ledgerscope.plans import margin_what_if as mw

    out = tempfile.mkdtemp(prefix="export-") + "/x"
    back = mw.scenario_export(spark, root_tiny, out_dir=out)
    first = spark.read.text(out).where(~F.col("value").startswith('"profile_id"')).first().value
    assert first.startswith('"') and first.count('"') == 24
    assert back.count() == spark.read.parquet(f"{root_tiny}/market_profiles.parquet").count() * 400


def test_csv_keeps_blanks_around_text(spark):
    path = tempfile.mkdtemp(prefix="blanks-") + "/t"
    df = spark.createDataFrame([(" Padded Co ", 1), ("plain", 2)], "name string, n int")
    sinks.write_csv(df, path)
    assert {tuple(r) for r in sinks.read_csv(spark, path, df.schema).collect()} == {(" Padded Co ", 1), ("plain", 2)}
