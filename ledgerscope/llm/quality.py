"""Quality rules with robust multivariate outlier limits.

Fixed base rules reject very short and very repetitive texts. For the others a
vector of transformed text statistics is compared with the typical texts of the
same language and source: the minimum covariance determinant estimate finds the
centre and spread of the tightest three quarters of a group, untouched by its
junk, and texts at a large Mahalanobis distance are rejected.

Concentration steps run for all groups at once. Each step is a pair of partial
aggregates, and what it finds per group is written to a table, whose size Spark then
knows when it joins the texts with it. A source with a third of all texts is thus no
hot spot; only one row per group is inverted in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.texts import WordHashes, shingles, stored

SPACES, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
CAPITALS, MARKS = bytes(range(65, 91)), b"!?;:()[]{}=+/\\_~^@\"'`-,."
MIN_WORDS = 50
# Transformed statistics and the smallest standard deviation that counts as a real difference.
FEATURES = {
    "ln(word_chars / n_words)": 0.12,
    "sqrt(n_symbols / word_chars)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_marks / word_chars)": 0.08,
    "sqrt(n_repeat_words / n_words)": 0.40,
    "sqrt(n_dup_lines / n_lines)": 0.30,
}
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]


def text_counts(text: str | None, hashes: WordHashes) -> tuple[int, ...]:
    """The counts named in ``_COUNTS`` for one whole text; zeros for a null text."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0,) * len(_COUNTS)
    bytes_of = lambda chars: len(raw) - len(raw.translate(None, chars))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        runs = shingles(hashes.of(words), 3)
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        again = np.zeros(len(words), bool)
        for i in range(3):
            again[i : i + len(runs)] |= times[which] > 1
        repeated = int(again.sum())
    return (
        len(words), len(text) - bytes_of(SPACES), bytes_of(SYMBOLS), len(lines) - len(set(lines)), repeated,
        bytes_of(CAPITALS), bytes_of(MARKS), len(lines),
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        rows = np.array([text_counts(t, hashes) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, len(_COUNTS))
        kept = [batch.column(c) for c in ("doc_id", "lang", "source")]
        yield pa.RecordBatch.from_arrays(kept + [pa.array(c) for c in rows.T], ["doc_id", "lang", "source", *_COUNTS])


def _chi_square(share: float, d: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty)."""
    return d * (1 - 2 / (9 * d) + NormalDist().inv_cdf(share) * (2 / (9 * d)) ** 0.5) ** 3


def _distance(x: Column, centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance written out over the flattened inverse."""
    d = len(FEATURES)
    off = [x[i] - centre[i] for i in range(d)]
    return sum((inverse[i * d + j] * off[i] * off[j] for i in range(d) for j in range(d)), F.lit(0.0))


def _invert(floors: list[float]):
    d = len(floors)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            inverses, dets = [], []
            for centre, products in zip(frame["centre"], frame["products"]):
                spread = np.reshape(products, (d, d)) - np.outer(centre, centre) + np.diag(np.square(floors))
                inverses.append(np.linalg.inv(spread).ravel())
                dets.append(np.linalg.slogdet(spread)[1])
            yield frame[["peer", "centre"]].assign(inverse=inverses, log_det=dets)

    return run


def _peers(measured: DataFrame, min_group: int) -> DataFrame:
    """Add ``peer``: language and source, or the language, or everything where fewer than ``min_group`` texts share it."""
    own = measured.withColumns({"narrow": F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"}), "wide": F.to_json(F.struct("lang"))})
    sizes = own.groupBy("narrow", "wide").agg(F.count("*").alias("n"))
    small = sizes.where(F.col("n") < min_group).groupBy("wide").agg(F.sum("n").alias("rest"))
    names = sizes.join(small, "wide", "left").select(
        "narrow",
        F.when(F.col("n") >= min_group, F.col("narrow")).when(F.col("rest") >= min_group, F.col("wide")).otherwise("all").alias("peer"),
    )
    return own.join(stored(names, "peers"), "narrow").drop("narrow", "wide")


def typical_texts(vectors: DataFrame, share: float, steps: int) -> DataFrame:
    """(peer, centre, inverse, log_det) from (peer, x): the tightest ``share`` of each group.

    Starts at the medians scaled by the quartile ranges and repeats concentration
    steps until no group's determinant shrinks by more than a thousandth.
    """
    d, floors = len(FEATURES), list(FEATURES.values())
    x = F.col("x")
    quartiles = vectors.groupBy("peer").agg(
        *(F.percentile_approx(x[i], [0.25, 0.5, 0.75], 2000).alias(f"q{i}") for i in range(d))
    )
    scale = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(floors[i])) for i in range(d)]
    estimate = quartiles.select(
        "peer", F.array(*(F.col(f"q{i}")[1] for i in range(d))).alias("centre"),
        F.array(*(1 / scale[i] ** 2 if i == j else F.lit(0.0) for i in range(d) for j in range(d))).alias("inverse"),
        F.lit(float("inf")).alias("log_det"),
    )
    for _ in range(steps):
        estimate = stored(estimate, "typical")
        near = vectors.join(estimate, "peer").select("peer", "x", _distance(x, F.col("centre"), F.col("inverse")).alias("distance"))
        limits = near.groupBy("peer").agg(F.percentile_approx("distance", share, 2000).alias("limit"))
        tight = near.join(stored(limits, "limits"), "peer").where("distance <= limit")
        sums = tight.groupBy("peer").agg(
            *(F.avg(x[i]).alias(f"m{i}") for i in range(d)),
            *(F.avg(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)),
        )
        moments = sums.select(
            "peer", F.array(*(f"m{i}" for i in range(d))).alias("centre"),
            F.array(*(f"p{min(i, j)}_{max(i, j)}" for i in range(d) for j in range(d))).alias("products"),
        )
        new = stored(
            moments.mapInPandas(_invert(floors), "peer string, centre array<double>, inverse array<double>, log_det double"), "typical"
        )
        shrunk = new.join(estimate.select("peer", F.col("log_det").alias("old")), "peer").where("old - log_det > 0.001")
        estimate = new
        if shrunk.isEmpty():
            break
    return estimate


def quality_rules(
    docs: DataFrame, share: float = 0.75, steps: int = 8, confidence: float = 0.9999, min_group: int = 200
) -> DataFrame:
    """The counts, base verdict and final verdict of every row of ``docs``.

    ``docs`` has doc_id, text, lang and source. A text fails the base rules with
    fewer than 50 words or when more than half of its words lie in three-word
    runs found twice or more. Others are kept unless their squared distance,
    scaled so that half of the typical group lies below the chi-square median,
    exceeds the chi-square quantile at ``confidence``. Nulls in lang or source
    form groups of their own; groups under ``min_group`` texts are judged with
    their language, or with all small groups. A null text has no words and fails.
    Repeated rows are judged each; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))
    kinds = "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in _COUNTS)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = stored(docs.mapInArrow(_count, kinds).withColumn("base_failed", failed), "counts")
    vector = F.array(*(F.expr(f) for f in FEATURES)).alias("x")
    passed = stored(_peers(counts.where("not base_failed"), min_group).select(*counts.columns, "peer", vector), "vectors")
    estimate = typical_texts(passed.select("peer", "x"), share, steps)
    measured = passed.join(estimate, "peer").withColumn("distance", _distance(F.col("x"), F.col("centre"), F.col("inverse")))
    d = len(FEATURES)
    scales = measured.groupBy("peer").agg((F.percentile_approx("distance", 0.5, 2000) / _chi_square(0.5, d)).alias("scale"))
    judged = measured.join(stored(scales, "scales"), "peer").withColumn("distance", F.col("distance") / F.greatest("scale", F.lit(1.0)))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    kept = judged.select(*columns, (F.col("distance") <= _chi_square(confidence, d)).alias("kept"), "distance")
    rest = counts.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return kept.unionAll(rest)
