"""Set returned units against the sales they reverse: the latest sale first.

Per customer and product, sales and returns work like a stack. A sale loses units where
the running sum of what follows it falls below zero: as many as the sum falls, at most
its own. So the matching needs window sums, no loop over lines.

Windows run per day first. What later days do to the stack comes from one row per day, so
a customer and product with very many lines still fill many tasks. Lines of products that
a customer never returned need no windows at all, see :func:`up_to_last_return`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money_round
from .retail import line_revenue, revenue_sum

# Units are counted to ten decimals.
UNITS = "decimal(38,10)"
_LARGEST = 1e24
_GROUP = ("customer_id", "stock_code")


def stock_movements(lines: DataFrame) -> DataFrame:
    """Valid sales and usable returns of typed lines, with signed ``units``.

    A return is a cancelled line with a date, a customer and a negative quantity. ``lines``
    must hold parsed columns, see :func:`~ledgerscope.operators.retail.parse_once`.
    """
    returned = F.col("invoice_no").startswith("C") & F.col("invoice_ts").isNotNull() & F.col("customer_id").isNotNull() & (F.col("quantity") < 0)
    size = F.greatest(F.least(F.col("quantity"), F.lit(_LARGEST)), F.lit(-_LARGEST))
    return lines.where(F.col("is_valid") | returned).select(
        *_GROUP,
        "invoice_ts",
        F.to_date("invoice_ts").alias("day"),
        (~F.col("is_valid")).alias("is_return"),
        F.coalesce(F.col("quantity_exact").cast(UNITS), size.cast(UNITS)).alias("units"),
        "quantity",
        "quantity_exact",
        "unit_price",
        "unit_price_exact",
    )


def _same_group(left: DataFrame, right: DataFrame, *more: str) -> Column:
    """Join condition on customer and product, where a missing product code equals another."""
    same = left["stock_code"].eqNullSafe(right["stock_code"])
    for name in ("customer_id", *more):
        same &= left[name] == right[name]
    return same


def up_to_last_return(movements: DataFrame) -> DataFrame:
    """Movements up to the last return of their customer and product: no return takes units of any other sale."""
    last = movements.where("is_return").groupBy(*_GROUP).agg(F.max("invoice_ts").alias("last_return"))
    # Returned products are looked up by hash, so that the sales need no sort.
    return movements.join(last.hint("shuffle_hash"), _same_group(movements, last) & (movements["invoice_ts"] <= last["last_return"]), "left_semi")


def _day_stacks(movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Movements with the sum ``after`` them on their day and its ``peak`` at later ones, and a row per day with the same of later days."""
    # Sales come before returns of the same time, and the dearest of them ends on top.
    latest_first = Window.partitionBy(*_GROUP, "day").orderBy(F.desc("invoice_ts"), F.desc("is_return"), F.desc("unit_price"))
    later = (Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(UNITS)
    lines = movements.withColumn("after", F.coalesce(F.sum("units").over(latest_first.rowsBetween(*later)), zero))
    lines = lines.withColumn("peak", F.max("after").over(latest_first.rowsBetween(*later)))
    later_days = Window.partitionBy(*_GROUP).orderBy(F.desc("day")).rowsBetween(*later)
    days = (
        lines.groupBy(*_GROUP, "day")
        .agg(F.sum("units").alias("total"), F.max("after").alias("day_peak"))
        .withColumn("after_day", F.coalesce(F.sum("total").over(later_days), zero))
        .withColumn("later_peak", F.max(F.col("after_day") + F.col("day_peak")).over(later_days))
    )
    return lines, days


def returned_sales(movements: DataFrame) -> DataFrame:
    """Every sale with ``taken``, the units of it that were returned later."""
    lines, days = _day_stacks(movements)
    days = days.select(*_GROUP, "day", (F.col("later_peak") - F.col("after_day")).cast(UNITS).alias("later_days_peak"))
    sales = lines.where(~F.col("is_return"))
    # The sum from a sale to a later line is what follows the sale less what follows that line.
    fall = (F.greatest("peak", "later_days_peak") - F.col("after")).cast(UNITS)  # null where nothing follows
    taken = F.least(F.greatest(fall, F.lit(0).cast(UNITS)), F.col("units"))
    return sales.join(days, _same_group(sales, days, "day")).select(*(sales[c] for c in movements.columns), taken.alias("taken"))


def unmatched_returns(movements: DataFrame) -> DataFrame:
    """Units returned beyond all sales made before, per customer and product that has any."""
    _, days = _day_stacks(movements)
    beyond = F.max(F.col("after_day") + F.col("day_peak")) - F.sum("total")
    return days.groupBy(*_GROUP).agg(beyond.cast("double").alias("unmatched_units")).where("unmatched_units > 0")


def monthly_net_revenue(returned: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """Per month of sale: revenue, the units returned of it at any time, and what is left.

    ``returned`` comes from :func:`returned_sales`. Where it lacks sales that nothing was
    taken from, ``sales`` holds all of them.
    """
    month = F.trunc("day", "month").alias("month")
    sold = (returned if sales is None else sales).select(month, line_revenue().alias("sold")).groupBy("month").agg(revenue_sum("sold").alias("sold"))
    # A wholly returned sale keeps its landed quantity, so that both cancel out exactly.
    whole = F.col("taken") == F.col("units")
    back = (
        returned.where("taken > 0")
        .withColumns({
            "returned_exact": F.when(whole, F.col("quantity_exact")).otherwise(F.col("taken").try_cast("decimal(38,16)")),
            "returned": F.when(whole, F.col("quantity")).otherwise(F.col("taken").cast("double")),
        })
        .select(month, "taken", line_revenue("returned").alias("back"))
        .groupBy("month")
        .agg(revenue_sum("back").alias("back"), F.sum("taken").cast("double").alias("units"))
    )

    def cents(exact, large):
        return F.when(large == 0, money_round(exact)).otherwise(exact.cast("double") + large)

    none, sold_sum = F.lit(0.0), F.col("sold")
    exact, large = F.coalesce(F.col("back")["exact"], F.lit(0).cast("decimal(38,13)")), F.coalesce(F.col("back")["large"], none)
    return sold.join(back, "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("month"),
        cents(sold_sum["exact"], sold_sum["large"]).alias("gross_revenue"),
        F.coalesce("units", none).alias("returned_units"),
        cents(exact, large).alias("returned_revenue"),
        F.greatest(cents(sold_sum["exact"] - exact, sold_sum["large"] - large), none).alias("net_revenue"),
    )
