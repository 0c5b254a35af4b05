"""Event study: how market series move around dated events.

Plan shape: series text is parsed and de-duplicated with a partial
aggregate; then one window pass per series, over observations and events
interleaved by date, numbers the observations and carries the last one
forward to each event (a backward as-of join without a range join), together
with the end of the window that follows it. The rows of a ±N-observation window,
where they are wanted, are an equi-join on ``(series_id, obs_no)``, so no event is
ever compared with the whole series.

A daily series holds at most one row per calendar day, so the per-series
window is bounded by the length of the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_decimal_text, parse_exact_date, round_half_even
from .ranking import ordinal_rank

PCT_KIND = "pct"


def series_scan(observations: DataFrame) -> DataFrame:
    """Usable observations numbered 1, 2, ... per series by date.

    A row is usable when the date is exactly ``yyyy-MM-dd`` and real and the
    trimmed value is a decimal number ('.' and empty text are missing). Exact
    repeats count once; unusable rows are dropped before numbering.
    """
    parsed = observations.select(
        "series_id",
        parse_exact_date(F.col("obs_date")).alias("date"),
        parse_decimal_text(F.col("value")).alias("value"),
    ).where(F.col("date").isNotNull() & F.col("value").isNotNull())
    # A valid date appears once per series apart from exact repeats, so any value of the group is the value.
    distinct = parsed.groupBy("series_id", "date").agg(F.min("value").alias("value"))
    number = F.row_number().over(Window.partitionBy("series_id").orderBy("date"))
    return distinct.withColumn("obs_no", number.cast("int"))


def unit_for(kind) -> F.Column:
    return F.when(kind == F.lit(PCT_KIND), F.lit("%")).otherwise(F.lit("bp"))


def event_series_pairs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every event with every series, with the series' kind and unit.

    The catalog is one row per series; it is broadcast only when Spark's
    size estimate is under the broadcast threshold, otherwise the product is
    a partitioned nested loop.
    """
    series = catalog.select("series_id", "kind", unit_for(F.col("kind")).alias("unit"))
    return events.select("event_id", "event_date").crossJoin(series).select(
        "event_id", "series_id", "event_date", "kind", "unit"
    )


def event_anchor(pairs: DataFrame, obs: DataFrame, after: int = 5) -> DataFrame:
    """Last observation on or before each event date, per pair (NULLs without one).

    Events and observations of a series are merged into one date-ordered
    stream (observations first on equal dates, so the match is inclusive);
    running ``max`` and ``last(ignorenulls)`` carry the latest observation to
    each event row in a single window pass. Each observation brings along how far
    the ``after`` observations that follow it reach and their last value, in
    ``horizon_obs`` and ``end_value``.
    """
    ahead = Window.partitionBy("series_id").orderBy("obs_no").rowsBetween(0, int(after))
    obs_rows = obs.select(
        "series_id",
        F.col("date").alias("d"),
        F.lit(0).alias("is_event"),
        F.lit(None).cast("string").alias("event_id"),
        F.struct(
            F.col("date").alias("anchor_date"),
            F.col("obs_no").alias("anchor_no"),
            F.col("value").alias("anchor_value"),
            (F.max("obs_no").over(ahead) - F.col("obs_no")).cast("int").alias("horizon_obs"),
            F.last("value").over(ahead).alias("end_value"),
        ).alias("anchor"),
    )
    ev_rows = pairs.where(F.col("event_date").isNotNull()).select(
        "series_id",
        F.col("event_date").alias("d"),
        F.lit(1).alias("is_event"),
        "event_id",
        F.lit(None).cast(obs_rows.schema["anchor"].dataType).alias("anchor"),
    )
    w = (
        Window.partitionBy("series_id")
        .orderBy("d", "is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = obs_rows.unionByName(ev_rows).select(
        "series_id", "event_id", "is_event", F.last("anchor", ignorenulls=True).over(w).alias("anchor")
    )
    anchors = carried.where(F.col("is_event") == 1).select("series_id", "event_id", "anchor.*")
    return pairs.select("event_id", "series_id").join(anchors, ["event_id", "series_id"], "left").select(
        "event_id", "series_id", "anchor_date", F.col("anchor_no").cast("int"), "anchor_value", "horizon_obs", "end_value"
    )


def event_window(anchors: DataFrame, obs: DataFrame, before: int = 5, after: int = 5) -> DataFrame:
    """Observations ``before`` to ``after`` positions around each anchor, cut at the series ends."""
    offsets = anchors.where(F.col("anchor_no").isNotNull()).select(
        "event_id",
        "series_id",
        "anchor_no",
        F.explode(F.sequence(F.lit(-int(before)), F.lit(int(after)))).alias("offset"),
    )
    targets = offsets.withColumn("obs_no", F.col("anchor_no") + F.col("offset"))
    return targets.join(obs.select("series_id", "obs_no", "date", "value"), ["series_id", "obs_no"]).select(
        "event_id", "series_id", F.col("offset").cast("int"), "date", "value"
    )


def move(kind: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """Change from ``start`` to ``end``: percent for ``pct`` series, else basis points, at two decimals."""
    pct = F.when(start != 0, (end / start - F.lit(1.0)) * F.lit(100.0))
    raw = F.when(start.isNull() | end.isNull(), F.lit(None).cast("double")).when(kind == F.lit(PCT_KIND), pct)
    return round_half_even(raw.otherwise((end - start) * F.lit(100.0)), 2)


def event_change(pairs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Move from the anchor to the last observation of the window, in percent or basis points, with direction.

    ``anchors`` carry the end of the window, so the window's rows are not needed.
    """
    base = pairs.select("event_id", "series_id", "kind", "unit").join(anchors, ["event_id", "series_id"], "left")
    change = F.col("change")
    return base.select(
        "event_id",
        "series_id",
        "unit",
        F.col("anchor_value").alias("start_value"),
        "end_value",
        "horizon_obs",
        move(F.col("kind"), F.col("anchor_value"), F.col("end_value")).alias("change"),
    ).withColumn("direction", F.when(change > 0, "positive").when(change < 0, "negative").when(change == 0, "neutral"))


def reference_moves(catalog: DataFrame, obs: DataFrame, anchors: DataFrame, after: int = 5) -> DataFrame:
    """Moves of every series over 0 to ``after`` observations from days that anchor no event.

    The later day may anchor one. Days without a move, as with a ``pct`` value of 0, are left out.
    """
    in_time = Window.partitionBy("series_id").orderBy("obs_no")
    ends = F.array(*[
        F.struct(F.lit(h).alias("horizon_obs"), (F.lead("value", h).over(in_time) if h else F.col("value")).alias("end_value"))
        for h in range(after + 1)
    ])
    event_days = anchors.where(F.col("anchor_no").isNotNull()).select("series_id", F.col("anchor_no").alias("obs_no")).distinct()
    ordinary = obs.select("series_id", "obs_no", "value", ends.alias("ends")).join(event_days, ["series_id", "obs_no"], "left_anti")
    return (
        ordinary.join(catalog.select("series_id", "kind"), "series_id")
        .select("series_id", "kind", "value", F.inline("ends"))
        .select("series_id", "horizon_obs", move(F.col("kind"), F.col("value"), F.col("end_value")).alias("move"))
        .where(F.col("move").isNotNull())
    )


def abnormal_moves(changes: DataFrame, references: DataFrame) -> DataFrame:
    """Each event move less the series' typical move over the same number of observations.

    The typical move is the exact median of the reference moves, the lower of the two
    middle ones. It is taken once per series and horizon: events share it.
    """
    typical = references.groupBy("series_id", "horizon_obs").agg(
        F.count(F.lit(1)).alias("days"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY move)").alias("typical")
    )
    counted = F.col("change").isNotNull()
    return changes.join(typical, ["series_id", "horizon_obs"], "left").select(
        "event_id",
        "series_id",
        "unit",
        "horizon_obs",
        "change",
        F.when(counted, F.coalesce("days", F.lit(0))).alias("reference_days"),
        F.when(counted, F.col("typical")).alias("typical_change"),
        round_half_even(F.col("change") - F.col("typical"), 2).alias("abnormal_change"),
    )


def shock_ranking(events: DataFrame, changes: DataFrame, references: DataFrame) -> DataFrame:
    """Events by how rare the moves after them were, the rarest first.

    A move's rarity is the share of the series' reference moves over the same horizon that
    are smaller in size, equal ones counting half. Reference moves shrink to one row per
    size first, and one ordered pass over sizes and event moves counts the smaller ones.
    """
    group = ["series_id", "horizon_obs"]
    sizes = references.groupBy(*group, F.abs("move").alias("size")).agg(F.count(F.lit(1)).alias("days"))
    moved = changes.where(F.col("change").isNotNull() & (F.col("horizon_obs") >= 1))
    rows = sizes.withColumn("event_id", F.lit(None).cast("string")).unionByName(
        moved.select("event_id", *group, F.abs("change").alias("size"), F.lit(0).cast("bigint").alias("days"))
    )
    up_to = Window.partitionBy(*group).orderBy("size").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same, everything = Window.partitionBy(*group, "size"), Window.partitionBy(*group)
    counted = rows.select(
        "event_id",
        "series_id",
        (F.sum("days").over(up_to) * 2 - F.sum("days").over(same)).alias("twice_smaller"),
        F.sum("days").over(everything).alias("days"),
    ).where(F.col("event_id").isNotNull() & (F.col("days") > 0))
    # Rarities are added as decimals, so that events of one date get the same score.
    rarity = counted.withColumn("rarity", (F.col("twice_smaller") / (F.col("days") * 2)).cast("decimal(20,15)"))
    scores = rarity.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("series_counted"),
        round_half_even(F.sum("rarity").cast("double") / F.count(F.lit(1)), 4).alias("shock_score"),
        F.min(F.struct((-F.col("rarity")).alias("rank"), "series_id"))["series_id"].alias("top_series_id"),
    )
    scored = events.select("event_id").join(scores, "event_id", "left")
    ranked = ordinal_rank(scored, [F.col("shock_score").desc_nulls_last(), F.col("event_id")], "position")
    return ranked.select(
        F.col("position").cast("int"), "event_id", F.coalesce("series_counted", F.lit(0)).alias("series_counted"), "shock_score", "top_series_id"
    )


def window_profile(windows: DataFrame) -> DataFrame:
    """Min-max scaled window values (divisor 1 for a flat window) with first and last date."""
    w = Window.partitionBy("event_id", "series_id")
    lo = F.min("value").over(w)
    hi = F.max("value").over(w)
    span = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
    return windows.select(
        "event_id",
        "series_id",
        "offset",
        ((F.col("value") - lo) / span).alias("scaled"),
        F.min("date").over(w).alias("first_date"),
        F.max("date").over(w).alias("last_date"),
        (F.col("offset") == 0).alias("is_anchor"),
    )


def event_documents(
    events: DataFrame, catalog: DataFrame, changes: DataFrame, windows: DataFrame
) -> DataFrame:
    """One nested row per event: movement and window per series.

    Each document holds one entry per series, so its size is the catalog size
    times the window width, independent of how long the series are.
    """
    labels = catalog.select("series_id", F.col("label").alias("series_label"))
    moves = changes.join(labels, "series_id").groupBy("event_id").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "series_id",
                    F.struct(F.col("series_label").alias("label"), "unit", "change"),
                )
            )
        ).alias("movements")
    )
    per_pair = windows.groupBy("event_id", "series_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("date", "value"))), lambda s: s
        ).alias("points")
    )
    # Series without an anchor get an empty list.
    all_pairs = changes.select("event_id", "series_id").join(per_pair, ["event_id", "series_id"], "left")
    wins = all_pairs.groupBy("event_id").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "series_id",
                    F.coalesce(
                        F.col("points"), F.array().cast("array<struct<date:date,value:double>>")
                    ),
                )
            )
        ).alias("windows")
    )
    return events.select("event_id", "label", "event_date", "category").join(moves, "event_id", "left").join(
        wins, "event_id", "left"
    )


def window_export_rows(events: DataFrame, catalog: DataFrame, windows: DataFrame) -> DataFrame:
    """Flat window rows with event and series labels instead of bare ids."""
    return (
        windows.join(events.select("event_id", F.col("label").alias("event_label")), "event_id")
        .join(catalog.select("series_id", F.col("label").alias("series_label")), "series_id")
        .select("event_id", "event_label", "series_id", "series_label", "date", "value")
    )


def event_output_checks(
    events: DataFrame, catalog: DataFrame, documents: DataFrame, anchors: DataFrame, windows: DataFrame,
    most_points: int = 11,
) -> DataFrame:
    """Pass or fail per completeness check; a window may hold ``most_points`` observations."""
    n_series = catalog.agg(F.count(F.lit(1))).scalar()
    n_events = events.agg(F.count(F.lit(1))).scalar()
    docs = documents.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.coalesce(F.size("movements"), F.lit(0)) != n_series).alias("bad_moves"),
    )
    per_pair = windows.groupBy("event_id", "series_id").agg(F.count(F.lit(1)).alias("n"))
    anchored = anchors.where(F.col("anchor_no").isNotNull()).select("event_id", "series_id")
    present = anchored.join(per_pair, ["event_id", "series_id"], "left").agg(
        F.count_if(F.col("n").isNull()).alias("missing_windows"),
        F.count_if(F.col("n") > most_points).alias("oversized"),
    )
    d, p = docs.select(F.struct("*")).scalar(), present.select(F.struct("*")).scalar()
    row = documents.sparkSession.range(1).select(
        d["n_docs"].alias("n_docs"),
        d["bad_moves"].alias("bad_moves"),
        p["missing_windows"].alias("missing_windows"),
        p["oversized"].alias("oversized"),
    )
    checks = F.array(
        F.struct(F.lit("all_events").alias("check_name"), (F.col("n_docs") == n_events).alias("passed")),
        F.struct(F.lit("all_movements").alias("check_name"), (F.col("bad_moves") == 0).alias("passed")),
        F.struct(F.lit("windows_present").alias("check_name"), (F.col("missing_windows") == 0).alias("passed")),
        F.struct(F.lit("window_size").alias("check_name"), (F.col("oversized") == 0).alias("passed")),
    )
    return row.select(F.inline(checks))


def event_category_impact(changes: DataFrame, events: DataFrame) -> DataFrame:
    """Per event category (NULL is a group) and series: count, mean, min and max rounded change."""
    joined = changes.where(F.col("change").isNotNull()).join(events.select("event_id", "category"), "event_id")
    return joined.groupBy("category", "series_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        # Changes carry two decimals, so an exact decimal sum makes the mean order-independent.
        (F.sum(F.col("change").cast("decimal(20,2)")).cast("double") / F.count(F.lit(1))).alias("mean_change"),
        F.min("change").alias("min_change"),
        F.max("change").alias("max_change"),
    )
