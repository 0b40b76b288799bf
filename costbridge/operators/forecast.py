"""Re-forecast of each lane's cost per unit for the weeks after a cut-off.

Planning resets lane rates from recent actuals. Candidate forecasts of a
target lane-week, all made from qualifying lane-weeks before the origin:

* ``naive``: the lane's last value;
* ``mean_k``, ``pooled_k``, ``median_k``: the lane's trailing mean,
  unit-weighted rate and median over its last k qualifying weeks;
* ``seasonal_k`` and ``seasonal_ewm``: a seasonal-index forecast. Freight
  rates are seasonal and the season is shared by the lanes, so a weekly
  index is estimated from the whole network without lane-mix effects: each
  lane-week's rate over its lane's mean rate, the median of those ratios per
  week, smoothed over three weeks. A lane's level is the mean of its last k
  (or the exponentially weighted mean of all its) rates divided by that
  index; the forecast is the level times the index of the target week 52
  weeks earlier.

Which candidate to use is decided by a backtest that repeats the task
``backtest_weeks`` before the cut-off and scores each candidate by mean
absolute percentage error on the weeks up to the cut-off; nothing at or
after the cut-off is read. Lanes without history fall back to the region's,
then the network's recent rate.

Lanes are small groups (one row per week) and the index has one row per
week, so no group or joined table grows with the shipment volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbridge.session import shared_dir

# Trailing window lengths, in qualifying lane-weeks, of the candidate forecasts.
WINDOWS = (4, 8, 13, 26)
# Window lengths, in qualifying lane-weeks, of the seasonal levels.
SEASONAL_WINDOWS = (4, 8, 13)
# Smoothing weight of the most recent week in the exponentially weighted level.
EWM_ALPHA = 0.3
YEAR_DAYS = 364


def qualifying(bridge: DataFrame) -> DataFrame:
    """Bridge rows with shipped units, complete cost and a cost per unit."""
    return bridge.where((F.col("actual_units") > 0) & (F.col("missing_cost_shipments") == 0)
                        & F.col("actual_cost_per_unit").isNotNull()).select(
        "week_start", "region", "lane", "actual_units", "actual_cost",
        F.col("actual_cost_per_unit").cast("double").alias("cpu"))


def candidate_names() -> list[str]:
    names = ["naive"]
    for k in WINDOWS:
        names += [f"mean_{k}", f"pooled_{k}", f"median_{k}"]
    names += [f"seasonal_{k}" for k in SEASONAL_WINDOWS] + ["seasonal_ewm"]
    return names


def _pooled() -> F.Column:
    return F.sum("actual_cost").cast("double") / F.sum("actual_units")


def _by_age(rows: DataFrame) -> DataFrame:
    """Number each lane's rows from its most recent (age 1) backwards."""
    recent = Window.partitionBy("region", "lane").orderBy(F.col("week_start").desc())
    return rows.withColumn("_age", F.row_number().over(recent))


def lane_candidates(history: DataFrame, origin: dt.date) -> DataFrame:
    """Per (region, lane), the lane-level candidates made at ``origin`` from
    rows strictly before it."""
    ranked = _by_age(history.where(F.col("week_start") < F.lit(origin)))
    aggs = [F.max_by("cpu", "week_start").alias("naive")]
    for k in WINDOWS:
        inside = F.col("_age") <= k
        aggs += [
            F.avg(F.when(inside, F.col("cpu"))).alias(f"mean_{k}"),
            (F.sum(F.when(inside, F.col("actual_cost"))).cast("double")
             / F.sum(F.when(inside, F.col("actual_units")))).alias(f"pooled_{k}"),
            F.median(F.when(inside, F.col("cpu"))).alias(f"median_{k}"),
        ]
    return ranked.groupBy("region", "lane").agg(*aggs)


def seasonal_index(history: DataFrame, origin: dt.date) -> DataFrame:
    """The network's weekly rate index from rows before ``origin``:
    (week_start, index), free of lane-mix effects."""
    rows = history.where(F.col("week_start") < F.lit(origin))
    lane_mean = F.avg("cpu").over(Window.partitionBy("region", "lane"))
    ratios = rows.select("week_start", (F.col("cpu") / lane_mean).alias("_ratio"))
    weekly = ratios.groupBy("week_start").agg(F.median("_ratio").alias("_index"))
    around = Window.orderBy("week_start").rowsBetween(-1, 1)
    return weekly.select("week_start", F.avg("_index").over(around).alias("index"))


def seasonal_levels(history: DataFrame, origin: dt.date, index: DataFrame) -> DataFrame:
    """Per (region, lane), its deseasonalised level at ``origin``."""
    rows = history.where(F.col("week_start") < F.lit(origin)).join(index, "week_start")
    ranked = _by_age(rows.select("region", "lane", "week_start",
                                 (F.col("cpu") / F.col("index")).alias("_level")))
    weight = F.pow(F.lit(1.0 - EWM_ALPHA), F.col("_age") - 1)
    aggs = [F.avg(F.when(F.col("_age") <= k, F.col("_level"))).alias(f"_level_{k}")
            for k in SEASONAL_WINDOWS]
    aggs.append((F.sum(weight * F.col("_level")) / F.sum(weight)).alias("_level_ewm"))
    return ranked.groupBy("region", "lane").agg(*aggs)


def forecasts(history: DataFrame, origin: dt.date, targets: DataFrame) -> DataFrame:
    """Every candidate forecast of each target (week_start, region, lane)."""
    lane = lane_candidates(history, origin)
    index = seasonal_index(history, origin)
    levels = seasonal_levels(history, origin, index)
    last_year = index.select(F.date_add("week_start", YEAR_DAYS).alias("week_start"),
                             F.col("index").alias("_season"))
    joined = (targets.join(lane, ["region", "lane"], "left")
              .join(levels, ["region", "lane"], "left")
              .join(last_year, "week_start", "left"))
    seasonal = [(F.col(f"_level_{k}") * F.col("_season")).alias(f"seasonal_{k}")
                for k in SEASONAL_WINDOWS]
    seasonal.append((F.col("_level_ewm") * F.col("_season")).alias("seasonal_ewm"))
    return joined.select("*", *seasonal)


def backtest_errors(history: DataFrame, cutoff: dt.date, backtest_weeks: int) -> DataFrame:
    """Mean absolute percentage error of every candidate, forecasting from
    ``cutoff - backtest_weeks`` the qualifying rows before ``cutoff``."""
    origin = cutoff - dt.timedelta(weeks=backtest_weeks)
    targets = history.where((F.col("week_start") >= F.lit(origin))
                            & (F.col("week_start") < F.lit(cutoff)))
    scored = forecasts(history, origin, targets)
    return scored.agg(*[F.avg(F.abs(F.col(n) - F.col("cpu")) / F.col("cpu")).alias(n)
                        for n in candidate_names()])


def choose_method(history: DataFrame, cutoff: dt.date, backtest_weeks: int = 13) -> str:
    """The candidate with the smallest backtest error (the last value if none scored).

    A candidate must forecast most backtest rows to compete; only the
    one-row error table reaches the driver.
    """
    errors = backtest_errors(history, cutoff, backtest_weeks).first().asDict()
    scored = {name: err for name, err in errors.items() if err is not None}
    if not scored:
        return "naive"
    return min(candidate_names(), key=lambda n: scored.get(n, float("inf")))


def reforecast_lane_rate(bridge: DataFrame, cutoff: dt.date = dt.date(2026, 7, 6),
                         backtest_weeks: int = 13, method: str | None = None) -> DataFrame:
    """Predicted cost per unit of every target lane-week on or after ``cutoff``.

    Targets are bridge rows on or after the cut-off with units shipped and
    complete cost. Training reads bridge rows before the cut-off only.
    """
    # The qualifying rows feed the backtest, the fallbacks, the final forecast
    # and the targets; checkpointing them once (lane-week grain, small) keeps
    # those passes from recomputing the review and cuts the lineage. Training
    # filters to the weeks before the cut-off.
    shared_dir(bridge.sparkSession)
    rows = qualifying(bridge).checkpoint()
    history = rows.where(F.col("week_start") < F.lit(cutoff))
    method = method or choose_method(history, cutoff, backtest_weeks)
    recent = history.where(F.col("week_start") >= F.lit(cutoff - dt.timedelta(weeks=13)))
    region = recent.groupBy("region").agg(_pooled().alias("_region"))
    network = recent.agg(_pooled().alias("_network")).first()["_network"]
    targets = rows.where(F.col("week_start") >= F.lit(cutoff)).select(
        "week_start", "region", "lane")
    made = forecasts(history, cutoff, targets).join(region, "region", "left")
    positive = [F.when(F.col(c) > 0, F.col(c)) for c in (method, "naive", "_region")]
    if network is not None and network > 0:
        positive.append(F.lit(float(network)))
    return made.select("week_start", "region", "lane",
                       F.coalesce(*positive).alias("predicted_cost_per_unit")).where(
        F.col("predicted_cost_per_unit").isNotNull())


def mean_absolute_percentage_error(predictions: DataFrame, bridge: DataFrame,
                                   cutoff: dt.date = dt.date(2026, 7, 6)) -> DataFrame:
    """MAPE of the predictions and of the last-value forecast, over targets
    that have a last value before the cut-off (one row)."""
    rows = qualifying(bridge)
    naive = lane_candidates(rows, cutoff).select("region", "lane", "naive")
    actual = rows.where(F.col("week_start") >= F.lit(cutoff)).select(
        "week_start", "region", "lane", "cpu")
    scored = actual.join(predictions, ["week_start", "region", "lane"]).join(
        naive, ["region", "lane"])
    return scored.agg(
        F.avg(F.abs(F.col("predicted_cost_per_unit") - F.col("cpu")) / F.col("cpu")).alias("mape"),
        F.avg(F.abs(F.col("naive") - F.col("cpu")) / F.col("cpu")).alias("naive_mape"),
        F.count(F.lit(1)).alias("targets"))
