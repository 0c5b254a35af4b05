"""Returns against a stack that is worked through line by line, and the repurchase forecast; all lines are made up."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from ledgerscope.operators import forecast as fc
from ledgerscope.operators import retail as rt
from ledgerscope.operators import returns as rn
from ledgerscope.plans import retail_summary as rs
from ledgerscope.sources.tables import read_table

RAW = "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string"


def by_stack(rows):
    """Net revenue per month and unmatched units, from typed rows."""
    months, unmatched, groups = defaultdict(lambda: [Decimal(0)] * 3), defaultdict(Decimal), defaultdict(list)
    for r in rows:
        is_return = not r.is_valid and r.invoice_no.startswith("C") and r.invoice_ts and r.customer_id is not None and (r.quantity or 0) < 0
        if r.is_valid or is_return:
            groups[r.customer_id, r.stock_code].append((r.invoice_ts, bool(is_return), r.unit_price if r.is_valid else 0.0, r))
    for key, events in groups.items():
        stack = []
        for ts, is_return, _, r in sorted(events, key=lambda e: e[:3]):
            units = abs(Decimal(r.quantity_exact))
            if not is_return:
                stack.append([units, Decimal(r.unit_price_exact), ts.strftime("%Y-%m")])
                months[stack[-1][2]][0] += units * stack[-1][1]
            while is_return and units and stack:
                taken = min(units, stack[-1][0])
                units, stack[-1][0] = units - taken, stack[-1][0] - taken
                months[stack[-1][2]][1] += taken
                months[stack[-1][2]][2] += taken * stack[-1][1]
                if not stack[-1][0]:
                    stack.pop()
            if is_return and units:
                unmatched[key] += units
    cents = lambda x: float(x.quantize(Decimal("0.01"), ROUND_HALF_EVEN))
    net = {m: (cents(g), float(u), cents(r), cents(g - r)) for m, (g, u, r) in months.items()}
    return net, {k: float(v) for k, v in unmatched.items()}


def computed(movements):
    net = {r.month: tuple(r)[1:] for r in rn.monthly_net_revenue(rn.returned_sales(movements)).collect()}
    return net, {(r.customer_id, r.stock_code): r.unmatched_units for r in rn.unmatched_returns(movements).collect()}


def test_returns_take_the_latest_sales_first(spark):
    rng, rows = random.Random(2), []
    for i in range(1500):
        ts = dt.datetime(2024, rng.choice([1, 1, 2]), rng.randrange(1, 5), rng.randrange(3))
        back = rng.random() < 0.4
        qty = rng.choice(["1", "2", "7", "2.5", "0.1"])
        rows.append((("C" if back else "") + str(i), rng.choice("AB"), "-" * back + qty, str(ts), rng.choice(["1.10", "3", "2.345", "x"]), rng.choice(["1", "2", "3", None]), "UK"))
    typed = rt.parse_once(rt.typed_lines(spark.createDataFrame(rows, RAW)))
    assert computed(rn.stock_movements(typed)) == by_stack(typed.collect())


def test_only_lines_up_to_the_last_return_are_matched(spark):
    def line(number, code, units, day, price="2"):
        return (number, code, units, f"2024-{day} 10:00:00", price, "1", "UK")

    never_returned = [line("1", "A", "3", "01-05"), line("2", "A", "4", "02-05")]
    after_the_return = [line("3", "B", "9", "03-01"), line("4", None, "1", "04-09")]
    matched = [line("5", "B", "5", "01-09"), line("6", "B", "2", "02-01", "3"), line("C7", "B", "-4", "02-01"), line("8", None, "1", "01-31"), line("C9", None, "-3", "02-02")]
    typed = rt.parse_once(rt.typed_lines(spark.createDataFrame(never_returned + after_the_return + matched, RAW)))
    movements = rn.stock_movements(typed)
    part = rn.up_to_last_return(movements)
    assert sorted(r.quantity for r in part.collect()) == sorted(float(r[2]) for r in matched)
    months = rn.monthly_net_revenue(rn.returned_sales(part), movements.where("not is_return")).collect()
    unmatched = {(r.customer_id, r.stock_code): r.unmatched_units for r in rn.unmatched_returns(part).collect()}
    assert ({r.month: tuple(r)[1:] for r in months}, unmatched) == computed(movements) == by_stack(typed.collect())


@pytest.mark.parametrize("folder", ["root_small", "root_odd"])
def test_returns_of_the_landed_lines(spark, request, folder):
    root = request.getfixturevalue(folder)
    typed = rt.typed_lines(read_table(spark, root, "invoice_lines")).collect()
    net, _ = by_stack(typed)
    assert {r.month: tuple(r)[1:] for r in rs.net_revenue_after_returns(spark, root).collect()} == net
    assert any(r[1] for r in net.values())


def share_right(rows):
    """Share of pairs of a buyer and another customer in which the buyer ranks higher."""
    again, others = ([value for value, bought in rows if bought is b] for b in (True, False))
    return sum((a > o) + (a == o) / 2 for a in again for o in others) / (len(again) * len(others))


def test_forecast_ranks_buyers_and_ignores_later_lines(spark, root_small):
    clean = rt.clean_lines(rt.typed_lines(read_table(spark, root_small, "invoice_lines"))).select("customer_id", "invoice_ts", "invoice_no").cache()
    got = {r.customer_id: (r.probability, r.bought_again) for r in rs.repurchase_forecast(spark, root_small).collect()}
    rows = clean.collect()
    cutoff = max(r.invoice_ts for r in rows).date() - dt.timedelta(days=90)
    orders, later = defaultdict(set), set()
    for r in rows:
        orders[r.customer_id].add(r.invoice_no) if r.invoice_ts.date() <= cutoff else later.add(r.customer_id)
    assert {c: b for c, (_, b) in got.items()} == {c: c in later for c in orders}
    assert all(0 <= p <= 1 for p, _ in got.values())
    assert share_right(got.values()) >= share_right([(len(n), c in later) for c, n in orders.items()]) - 0.03
    last = max(r.invoice_ts for r in rows)
    fewer = clean.where((clean.invoice_ts <= dt.datetime.combine(cutoff, dt.time.max)) | (clean.invoice_ts == last))
    again = {r.customer_id: r.probability for r in fc.repurchase_forecast(fc.purchase_days(fewer.repartition(3))).collect()}
    assert again == {c: p for c, (p, _) in got.items()}


def test_forecast_without_a_past_to_learn_from(spark):
    days = spark.createDataFrame([(1, dt.date(2024, 1, 1), 5), (2, dt.date(2024, 1, 1), 2), (2, dt.date(2024, 6, 1), 1)], "customer_id long, day date, orders long")
    got = {r.customer_id: r for r in fc.repurchase_forecast(days).collect()}
    assert got[1].probability > got[2].probability and (got[1].bought_again, got[2].bought_again) == (False, True)
    assert fc.repurchase_forecast(days.limit(0)).count() == 0
