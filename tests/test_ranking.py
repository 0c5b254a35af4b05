"""Table-wide ordinal ranks match a single-partition row_number under any partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerscope.operators.ranking import ordinal_rank, quartile_from_rank, top_k


def test_rank_equals_row_number_with_ties(spark):
    df = spark.range(0, 2000).select(F.col("id"), (F.col("id") % 7).alias("v"))
    want = df.select("id", F.row_number().over(Window.orderBy("v", "id")).alias("r"))
    for parts in (1, 3, 16):
        got = ordinal_rank(df.repartition(5), [F.col("v"), F.col("id")], "r", num_partitions=parts)
        assert sorted(got.select("id", "r").collect()) == sorted(want.collect())


def test_quartile_formula_is_not_ntile(spark):
    df = spark.createDataFrame([(r, 6) for r in range(1, 7)], "r long, n long")
    assert [x[0] for x in df.select(quartile_from_rank(F.col("r"), F.col("n"))).collect()] == [1, 1, 2, 3, 4, 4]


def test_top_k_numbers_only_the_first_rows(spark):
    df = spark.range(0, 100).select((F.col("id") * 3 % 100).alias("v"))
    got = top_k(df, [F.col("v").desc()], 3).orderBy("position").collect()
    assert [(r.position, r.v) for r in got] == [(1, 99), (2, 98), (3, 97)]
