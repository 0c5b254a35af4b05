"""As-of anchors, windows and moves on series built here."""

import datetime as dt
from collections import defaultdict

import pytest

from ledgerscope.operators import event_study as ev
from ledgerscope.plans import event_shock_map as es

CATALOG = "series_id string, source_id string, label string, kind string, frequency string"
EVENTS = "event_id string, label string, event_date date, category string"
OBS = "series_id string, obs_date string, value string"


def weekdays(start, n):
    d, out = start, []
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def build(spark, series_values, events, kinds=None):
    kinds = kinds or {}
    catalog = spark.createDataFrame(
        [(s, "src", f"label {s}", kinds.get(s, "pct"), "daily") for s in series_values], CATALOG
    )
    obs = spark.createDataFrame(
        [(s, d.isoformat(), v) for s, pts in series_values.items() for d, v in pts], OBS
    )
    ev_df = spark.createDataFrame(events, EVENTS)
    pairs = ev.event_series_pairs(ev_df, catalog)
    o = ev.series_scan(obs)
    anchors = ev.event_anchor(pairs, o)
    windows = ev.event_window(anchors, o)
    return pairs, anchors, windows, ev.event_change(pairs, anchors)


def test_known_moves_in_percent_and_basis_points(spark):
    days = weekdays(dt.date(2020, 3, 4), 11)
    pct = [46.78, 45.9, 41.14, 31.05, 34.47, 33.13, 31.56, 31.72, 28.96, 26.96, 20.48]
    bps = [1.02, 0.92, 0.74, 0.54, 0.76, 0.82, 0.88, 0.94, 0.73, 1.02, 1.18]
    series = {"vol": [(d, str(v)) for d, v in zip(days, pct)], "rate": [(d, str(v)) for d, v in zip(days, bps)]}
    _, _, windows, changes = build(spark, series, [("e1", "shock", dt.date(2020, 3, 11), "c")], {"rate": "bps"})
    got = {r.series_id: r for r in changes.collect()}
    assert got["vol"].change == -38.18 and got["vol"].unit == "%" and got["vol"].direction == "negative"
    assert got["rate"].change == 36.0 and got["rate"].unit == "bp" and got["rate"].horizon_obs == 5
    assert windows.count() == 22


def test_weekend_event_and_dropped_dates_anchor_to_previous_observation(spark):
    series = {"s": [(dt.date(2024, 1, 5), "10"), (dt.date(2024, 1, 8), "."), (dt.date(2024, 1, 9), "12")]}
    events = [("sun", "sunday", dt.date(2024, 1, 7), None), ("gap", "on a missing value", dt.date(2024, 1, 8), None)]
    _, anchors, _, _ = build(spark, series, events)
    got = {r.event_id: r for r in anchors.collect()}
    assert str(got["sun"].anchor_date) == "2024-01-05" and str(got["gap"].anchor_date) == "2024-01-05"


def test_event_before_series_and_null_date_have_no_anchor(spark):
    series = {"s": [(dt.date(2024, 1, 5), "10"), (dt.date(2024, 1, 8), "11")]}
    events = [("early", "before", dt.date(2023, 1, 1), None), ("none", "no date", None, None)]
    _, anchors, windows, changes = build(spark, series, events)
    assert all(r.anchor_no is None for r in anchors.collect())
    assert windows.count() == 0
    assert all(r.change is None and r.direction is None for r in changes.collect())


def test_short_tail_shortens_the_horizon(spark):
    days = weekdays(dt.date(2024, 1, 1), 4)
    series = {"s": [(d, str(10 + i)) for i, d in enumerate(days)]}
    events = [("near_end", "two left", days[1], None), ("at_end", "none left", days[3], None), ("after", "later", dt.date(2030, 1, 1), None)]
    _, _, _, changes = build(spark, series, events)
    got = {r.event_id: r for r in changes.collect()}
    assert got["near_end"].horizon_obs == 2 and got["near_end"].change == pytest.approx(18.18)
    assert got["at_end"].horizon_obs == 0 and got["at_end"].change == 0.0 and got["at_end"].direction == "neutral"
    assert got["after"].horizon_obs == 0 and got["after"].change == 0.0


def test_percent_change_from_zero_is_null(spark):
    series = {"s": [(dt.date(2024, 1, 1), "0"), (dt.date(2024, 1, 2), "1")]}
    _, _, _, changes = build(spark, series, [("z", "zero", dt.date(2024, 1, 1), None)])
    r = changes.first()
    assert r.start_value == 0.0 and r.end_value == 1.0 and r.change is None


def test_flat_window_scales_to_zero(spark):
    series = {"s": [(d, "5") for d in weekdays(dt.date(2024, 1, 1), 6)]}
    _, _, windows, _ = build(spark, series, [("f", "flat", dt.date(2024, 1, 3), None)])
    prof = ev.window_profile(windows).collect()
    assert all(r.scaled == 0.0 for r in prof) and sum(r.is_anchor for r in prof) == 1


def test_unsorted_and_repeated_rows(spark):
    obs = spark.createDataFrame(
        [("s", "2024-01-03", "3"), ("s", "2024-01-01", "1"), ("s", "2024-01-01", "1"), ("s", "2020-02-30", "9"), ("s", "n.d.", "9")],
        OBS,
    )
    got = [(str(r.date), r.obs_no) for r in ev.series_scan(obs).orderBy("obs_no").collect()]
    assert got == [("2024-01-01", 1), ("2024-01-03", 2)]


def test_whole_job_with_longer_windows(spark, root_tiny):
    docs = es.event_shock_map(spark, root_tiny, before=10, after=10)
    assert docs.count() == spark.read.parquet(f"{root_tiny}/market_events.parquet").count()


def moves_by_hand(spark, root):
    """Event moves, and per series and horizon the moves from days that anchor no event, from the landed rows."""
    kinds = {r.series_id: r.kind for r in spark.read.parquet(f"{root}/series_catalog.parquet").collect()}
    series, anchors, references = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in sorted(es.series_scan(spark, root).collect(), key=lambda r: r.obs_no):
        series[r.series_id].append(r.value)
    for r in es.event_anchor(spark, root).collect():
        anchors[r.series_id].add(r.anchor_no)
    for s, kind in kinds.items():
        for i, start in enumerate(series[s]):
            for h in range(6):
                if i + 1 not in anchors[s] and i + h < len(series[s]) and (kind != "pct" or start):
                    end = series[s][i + h]
                    references[s, h].append(round(((end / start - 1.0) if kind == "pct" else end - start) * 100.0 * 100.0) / 100.0)
    return es.event_change(spark, root).collect(), references


@pytest.mark.parametrize("folder", ["root_tiny", "root_odd"])
def test_abnormal_moves_and_rarities_equal_a_search_through_all_days(spark, request, folder):
    root = request.getfixturevalue(folder)
    changes, references = moves_by_hand(spark, root)
    want, rarities = {}, defaultdict(list)
    for r in changes:
        days = sorted(references[r.series_id, r.horizon_obs])
        typical = days[(len(days) - 1) // 2] if days and r.change is not None else None
        want[r.event_id, r.series_id] = (None if r.change is None else len(days), typical)
        if r.change is not None and r.horizon_obs and days:
            sizes = [abs(d) for d in days]
            share = (sum(d < abs(r.change) for d in sizes) + sum(d == abs(r.change) for d in sizes) / 2) / len(days)
            rarities[r.event_id].append((-share, r.series_id))
    got = es.event_window_abnormal_moves(spark, root).collect()
    assert {(r.event_id, r.series_id): (r.reference_days, r.typical_change) for r in got} == want
    assert all(r.abnormal_change == (None if r.typical_change is None else pytest.approx(r.change - r.typical_change, abs=0.001)) for r in got)
    ranked = sorted(es.event_shock_ranking(spark, root).collect())
    assert [r.position for r in ranked] == list(range(1, len({r.event_id for r in changes}) + 1))
    for r in ranked:
        rows = rarities[r.event_id]
        assert (r.series_counted, r.top_series_id) == (len(rows), min(rows)[1] if rows else None)
        assert r.shock_score == (pytest.approx(-sum(x for x, _ in rows) / len(rows), abs=0.0001) if rows else None)
    assert ranked == sorted(ranked, key=lambda r: (r.shock_score is None, -(r.shock_score or 0), r.event_id))


def test_scaling_a_percent_series_changes_nothing(spark):
    days, got = weekdays(dt.date(2024, 1, 1), 60), []
    for factor in (1, 1000):
        series = {"s": [(d, str((100 + i * i % 17) * factor)) for i, d in enumerate(days)]}
        catalog = spark.createDataFrame([("s", "src", "label", "pct", "daily")], CATALOG)
        obs = ev.series_scan(spark.createDataFrame([("s", str(d), v) for d, v in series["s"]], OBS))
        pairs = ev.event_series_pairs(spark.createDataFrame([("e", "event", days[20], None)], EVENTS), catalog)
        anchors = ev.event_anchor(pairs, obs)
        got.append(ev.abnormal_moves(ev.event_change(pairs, anchors), ev.reference_moves(catalog, obs, anchors)).collect())
    assert got[0] == got[1] and got[0][0].reference_days == 54
