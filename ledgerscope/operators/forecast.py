"""Forecast which customers buy again, learned from their own past.

The model learns at an earlier date, one horizon before the cutoff, from what happened
between the two, and is then applied at the cutoff. Nothing after the cutoff is used.

Customers are described by few numbers, and training needs only how many of them share
each rounded description and how many of those bought again. These counts are whole
numbers in a table of bounded size, so the model is the same however Spark spreads the
customers, and it is fitted in one place whatever their number.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("orders", "recent_orders", "days_since", "days_known")
# Steps per doubling to which descriptions are rounded for training.
_STEPS = 4
_PENALTY = 1.0


def purchase_days(clean: DataFrame) -> DataFrame:
    """Distinct invoices per customer and day."""
    return clean.groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(F.count_distinct("invoice_no").alias("orders"))


def customers_at(days: DataFrame, date: dt.date, horizon: int) -> DataFrame:
    """Customers who had bought by ``date``: the logarithms of their features, and whether they bought after it."""
    past, day = F.col("day") <= F.lit(date), F.col("day")
    recent = past & (day > F.lit(date - dt.timedelta(days=horizon)))
    known = days.groupBy("customer_id").agg(
        F.sum(F.when(past, F.col("orders"))).alias("orders"),
        F.coalesce(F.sum(F.when(recent, F.col("orders"))), F.lit(0)).alias("recent_orders"),
        F.date_diff(F.lit(date), F.max(F.when(past, day))).alias("days_since"),
        F.date_diff(F.lit(date), F.min(F.when(past, day))).alias("days_known"),
        F.coalesce(F.bool_or(day > F.lit(date)), F.lit(False)).alias("bought_again"),
    )
    logs = [F.log2(F.col(f).cast("double") + 1).alias(f) for f in FEATURES]
    return known.where("orders is not null").select("customer_id", "bought_again", *logs)


def fit(features: np.ndarray, buyers: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton steps; the first weight is the constant."""
    x = np.column_stack([np.ones(len(features)), features])
    n, penalty = buyers + others, np.diag([1e-6] + [_PENALTY] * features.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (buyers - n * p) - penalty @ weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-10:
            break
    return weights


def learned_weights(earlier: DataFrame) -> list[float] | None:
    """Weights from customers whose next horizon has passed; none if all or none of them bought again."""
    cells = [F.round(F.col(f) * _STEPS).cast("int").alias(f) for f in FEATURES]
    bought = F.count_if("bought_again").alias("buyers")
    # Features are bounded numbers of days and logarithms of counts, which bounds the number of cells.
    rows = sorted(earlier.select(*cells, "bought_again").groupBy(*FEATURES).agg(bought, F.count("*").alias("n")).collect())
    table = np.array(rows, float).reshape(-1, len(FEATURES) + 2)
    buyers, n = table[:, -2], table[:, -1]
    if not 0 < buyers.sum() < n.sum():
        return None
    return fit(table[:, :-2] / _STEPS, buyers, n - buyers).tolist()


def repurchase_forecast(days: DataFrame, horizon: int = 90) -> DataFrame:
    """``probability`` and ``bought_again`` for everyone who had bought by the cutoff, ``horizon`` days before the last day.

    ``days`` are :func:`purchase_days`; they are read several times, so pass a stored table.
    Without both kinds of customers to learn from, those with more orders rank higher.
    """
    last = days.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    cutoff = last - dt.timedelta(days=horizon)
    earlier = customers_at(days.where(F.col("day") <= F.lit(cutoff)), cutoff - dt.timedelta(days=horizon), horizon)
    weights = learned_weights(earlier)
    score: Column = F.col("orders") if weights is None else F.lit(weights[0])
    for feature, weight in zip(FEATURES, (weights or [])[1:]):
        score = score + F.lit(weight) * F.col(feature)
    return customers_at(days, cutoff, horizon).select("customer_id", (1 / (1 + F.exp(-score))).alias("probability"), "bought_again")
